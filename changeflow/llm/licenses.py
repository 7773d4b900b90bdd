"""License statements in documents, by ordered signature rules.

A rule is a regular expression over a text's words that must match from a keyword on. The keyword
is the expression's first word, so rules are only tried where their keyword stands. Rules
are ordered: an identifier tag goes before a grant ("licensed under ..."), that before
"under ...", and that before a bare name. The last rules know sentences of the licenses' own texts. A detection that lies within another is
suppressed; of two with the same extent the one whose rule comes first stays.

Some phrases are certain: they are counted wherever they stand and their labels always
stay. Words are runs of characters other than ASCII marks, with A-Z in lower case; null and
empty texts have none, no labels and score 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.contamination import lower_words
from changeflow.llm.tables import read

# Words of the longest statement that a rule can match, with room to spare.
LONGEST = 32

CERTAIN = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_GPL = "(?:gnu general public licen[sc]e|gnu gpl|gpl)"
_LGPL = "(?:gnu lesser general public licen[sc]e|gnu lgpl|lgpl)"
_LATER = "( only| or later)?"


def _version(number: str) -> str:
    """A version after a name: "version 3", "v3", "3", or as the GNU notices give it."""
    return f"(?:( version| v)? v?{number}| as published by the free software foundation( either)? version {number})"


# Labels, and the words by which a license is named; the first word of each is its keyword.
NAMES = {
    "mit": "mit( x11| expat)? licen[sc]e",
    "mit-0": "mit( no attribution| 0 license)",
    "apache-1.1": "apache( software)? license( version| v)? v?1 1",
    "apache-2": "apache( software)?( license)?( version| v)? v?2( 0)?( license)?(?! [1-9]( |$))",
    "bsd-2-clause": "(?:bsd 2 clause|bsd two clause|simplified bsd|freebsd)( license)?",
    "bsd-3-clause": "(?:bsd 3 clause|bsd three clause|new bsd|revised bsd|modified bsd)( license)?",
    "bsd-4-clause": "(?:bsd 4 clause|original bsd)( license)?",
    "bsd": "bsd( style)? license",
    "0bsd": "(?:0bsd|zero clause bsd)( license)?",
    "isc": "isc license",
    "gpl": f"{_GPL}{_LATER}",
    "gpl-1": f"(?:{_GPL}{_version('1( 0)?')}|gplv1){_LATER}",
    "gpl-2": f"(?:{_GPL}{_version('2( 0)?')}|gplv2( 0)?){_LATER}",
    "gpl-3": f"(?:{_GPL}{_version('3( 0)?')}|gplv3( 0)?){_LATER}",
    "lgpl": f"{_LGPL}{_LATER}",
    "lgpl-2": f"(?:gnu library general public licen[sc]e({_version('2( 0)?')})?|{_LGPL}{_version('2( 0)?')}|lgplv2( 0)?){_LATER}",
    "lgpl-2.1": f"(?:{_LGPL}{_version('2 1')}|lgplv2 1){_LATER}",
    "lgpl-3": f"(?:{_LGPL}{_version('3( 0)?')}|lgplv3( 0)?){_LATER}",
    "agpl-3": f"(?:(?:gnu affero general public licen[sc]e|affero general public licen[sc]e|gnu agpl|agpl)({_version('3( 0)?')})?|agplv3( 0)?){_LATER}",
    "gfdl": "(?:gnu free documentation license|gfdl)( version)?( 1 [123])?",
    "mpl-1.1": "(?:mozilla public license|mpl)( version| v)? v?1 1",
    "mpl-2": "(?:mozilla public license|mpl)( version| v)? v?2( 0)?",
    "epl-1": "(?:eclipse public license|epl)( version| v)? v?1( 0)?",
    "epl-2": "(?:eclipse public license|epl)( version| v)? v?2( 0)?",
    "edl-1": "eclipse distribution license( version| v)? v?1( 0)?",
    "cddl-1": "(?:common development and distribution license|cddl)( version| v)?( v?1)?( [01])?",
    "cpl-1": "common public license( version| v)?( v?1 0)?",
    "eupl-1.2": "(?:european union public licen[cs]e|eupl)( version| v)?( v?1 [12])?",
    "osl-3": "(?:open software license|osl)( version| v)? v?3( 0)?",
    "afl-3": "(?:academic free license|afl)( version| v)? v?3( 0)?",
    "artistic-2": "artistic license( version| v)?( v?2)?( 0)?",
    "boost-1": "(?:boost software license|bsl 1)( version| v)?( v?1)?( 0)?",
    "busl-1.1": "(?:business source license|busl)( version| v)?( v?1 1)?",
    "sspl-1": "(?:server side public license|sspl)( version| v)?( v?1)?",
    "elastic-2": "elastic license( version| v)?( v?2)?( 0)?",
    "unlicense": "(?:unlicense|the unlicense)",
    "wtfpl": "(?:wtfpl|do what the fuck you want to public license)",
    "zlib": "zlib( libpng)? license",
    "libpng": "libpng license",
    "openssl": "openssl license",
    "php-3": "php license( version| v)?( v?3)?( 01?)?",
    "python-2": "(?:python software foundation license|psf license|python license)( version| v)?( v?2)?",
    "postgresql": "postgresql license",
    "ruby": "ruby license",
    "ncsa": "(?:ncsa open source license|university of illinois ncsa)",
    "ms-pl": "(?:microsoft public license|ms pl)",
    "ms-rl": "(?:microsoft reciprocal license|ms rl)",
    "ofl-1.1": "(?:sil open font license|open font license|ofl)( version| v)?( v?1 1)?",
    "odbl-1": "(?:open database license|open data commons open database license|odbl)( version| v)?( v?1 0)?",
    "odc-by-1": "(?:open data commons attribution license|odc by)( version| v)?( v?1 0)?",
    "pddl-1": "(?:public domain dedication and license|pddl)( version| v)?( v?1 0)?",
    "cc0": "(?:cc0|creative commons zero|cc zero)( 1 0)?( universal)?",
    "cc-by": "(?:cc by|creative commons attribution)( \\d( \\d)?)?( international| unported)?( license)?",
    "cc-by-sa": "(?:cc by sa|creative commons attribution share ?alike)( \\d( \\d)?)?( international| unported)?( license)?",
    "cc-by-nd": "(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s)( \\d( \\d)?)?( international| unported)?( license)?",
    "cc-by-nc": "(?:cc by nc|creative commons attribution non ?commercial)( \\d( \\d)?)?( international| unported)?( license)?",
    "cc-by-nc-sa": "(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)( \\d( \\d)?)?( international| unported)?( license)?",
    "cc-by-nc-nd": "(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s)( \\d( \\d)?)?( international| unported)?( license)?",
    "public-domain": "public domain",
    "all-rights-reserved": "all rights reserved",
}

# Names that mean other things too: with nothing before them they need the word license.
ALONE = {
    "apache-2": "(?:apache( software)? license( version| v)? v?2( 0)?|apache( software)?( version| v)? v?2( 0)? license)",
    "epl-1": "(?:eclipse public license( version| v)? v?1( 0)?|epl( version| v)? v?1( 0)? license)",
    "epl-2": "(?:eclipse public license( version| v)? v?2( 0)?|epl( version| v)? v?2( 0)? license)",
}

# Words of identifiers that do not name a license outside an identifier tag.
IDENTIFIERS = {
    "mit": "mit",
    "mit-0": "mit 0",
    "apache-1.1": "apache 1 1",
    "isc": "isc",
    "zlib": "zlib( acknowledgement)?",
    "libpng": "libpng( 2 0)?",
    "openssl": "openssl",
    "php-3": "php 3 01?",
    "python-2": "(?:psf|python) 2 0( 1)?",
    "postgresql": "postgresql",
    "ruby": "ruby",
    "ncsa": "ncsa",
    "artistic-2": "artistic 2 0",
    "elastic-2": "elastic 2 0",
    "cpl-1": "cpl 1 0",
}

# Sentences of the licenses' own texts, as far as they tell the license.
TEXTS = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "boost-1": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software",
    "ofl-1.1": "permission is hereby granted free of charge to any person obtaining a copy of the font software",
    "isc": "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted provided that",
    "0bsd": "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted",
    "postgresql": "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement",
    "zlib": "permission is granted to anyone to use this software for any purpose including commercial applications",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-3-clause": "neither the names? of( [^ ]+){1,12} nor the names of( its| the)? contributors may be used",
    "unlicense": "unencumbered software released into the public domain",
}

# What may stand before a name, from the surest to the least, with its strength.
FORMS = (
    ("spdx license identifier ", 1.0),
    ("licensed under( the)?( terms of( the)?)? ", 0.95),
    ("released under( the)?( terms of( the)?)? ", 0.95),
    ("distributed under( the)?( terms of( the)?)? ", 0.95),
    ("available under( the)?( terms of( the)?)? ", 0.9),
    ("under( the)?( terms of( the)?)? ", 0.8),
    ("", 0.5),
)


def _keywords(pattern: str) -> set[str]:
    """The words with which a match can begin."""
    group = pattern.startswith("(?:")
    heads = pattern[3 : pattern.index(")", 3)].split("|") if group and "(" not in pattern[3 : pattern.index(")", 3)] else None
    if heads is None and group:
        heads, depth, head = [], 0, ""
        for mark in pattern[3:]:
            depth += (mark == "(") - (mark == ")")
            if depth < 0:
                break
            if mark == "|" and depth == 0:
                heads.append(head)
                head = ""
            else:
                head += mark
        heads.append(head)
    words = [_keywords(head) if head.startswith("(?:") else {head.replace("(", " ").split()[0]} for head in heads or [pattern]]
    return set().union(*words)


def rules() -> list[tuple[str, int, str, str, float]]:
    """Keyword, order, expression, label and strength of every rule."""
    listed, order = [], 0
    for before, strength in FORMS:
        for label, name in NAMES.items():
            order += 1
            pattern = f"{before}{name}" if before else ALONE.get(label, name)
            for keyword in sorted(_keywords(pattern)):
                listed.append((keyword, order, f"^(?:{pattern})(?= |$)", label, strength))
    for before, strength, names in ((FORMS[0][0], FORMS[0][1], IDENTIFIERS), ("", 0.9, TEXTS)):
        for label, name in names.items():
            order += 1
            listed.append((f"{before}{name}".split()[0], order, f"^(?:{before}{name})(?= |$)", label, strength))
    for phrase, label in CERTAIN.items():
        listed.append((phrase.split()[0], 0, f"^{phrase}(?= |$)", label, 0.9))
    return listed


def scan(documents: DataFrame) -> DataFrame:
    """Places of certain phrases, labels and score for every row."""
    spark = documents.sparkSession
    table = spark.createDataFrame(rules(), "keyword string, rule int, pattern string, label string, strength double")
    keywords = F.array(*(F.lit(word) for word in sorted({rule[0] for rule in rules()})))
    words = documents.select("doc_id", lower_words(F.col("text")).alias("words"))
    gated = F.when(F.arrays_overlap("words", keywords), F.col("words"))
    places = words.select("doc_id", "words", F.posexplode_outer(gated).alias("at", "word")).filter(
        F.coalesce("at", F.lit(0)).eqNullSafe(0) | F.array_contains(keywords, F.col("word"))
    )
    context = places.select(
        "doc_id",
        F.size("words").alias("n_words"),
        "at",
        "word",
        F.when(F.col("at").isNotNull(), F.array_join(F.slice("words", F.col("at") + 1, F.lit(LONGEST)), " ")).alias("context"),
    )
    tried = context.join(F.broadcast(table), F.col("word") == F.col("keyword"), "left").withColumn(
        "match", F.expr("regexp_extract(context, pattern, 0)")
    )
    found = tried.withColumn("end", F.when(F.col("match") != "", F.col("at") + F.size(F.split("match", " ")))).filter(
        F.col("end").isNotNull() | F.coalesce("at", F.lit(0)).eqNullSafe(0)
    )
    certain = F.col("end").isNotNull() & (F.col("rule") == 0)
    ranked = Window.partitionBy("doc_id").orderBy("at", F.desc_nulls_last("end"), "rule").rowsBetween(Window.unboundedPreceding, -1)
    stays = F.col("end").isNotNull() & (F.coalesce(F.max("end").over(ranked), F.lit(-1)) < F.col("end"))
    labels = lambda rows: F.array_join(F.array_sort(F.collect_set(F.when(rows, F.col("label")))), ",")
    return (
        found.withColumn("stays", stays | certain)
        .groupBy("doc_id")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.count_if(certain).alias("n_base"),
            F.min(F.when(certain, F.col("at"))).cast("long").alias("first_word"),
            F.max(F.when(certain, F.col("at"))).cast("long").alias("last_word"),
            labels(certain).alias("base_labels"),
            labels(F.col("stays")).alias("labels"),
            F.coalesce(F.max(F.when(F.col("stays"), F.col("strength"))), F.lit(0.0)).alias("score"),
        )
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License statements of every document."""
    return scan(read(spark, folder, "documents"))
