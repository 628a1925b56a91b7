"""License notices in texts, found by ordered signature rules.

A rule is a regular expression over a text's words with one keyword in it. The
keyword finds the few places worth looking at, and a second word the rule
needs must be near before the expression is tried. Where detections overlap,
the one that contains the other stays, then the one of higher priority.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.ascii_words import words_of
from souk.llm.components import saved
from souk.sources.tables import read_table

# Words on either side of a keyword that a rule may use.
REACH = 14

# Label: the word that must be near, and the name as an expression over words.
NAMES = {
    "agpl-3.0": ("affero", "(gnu )?affero general public"),
    "agpl": ("agpl", "agpl( ?v?[13])?( 0)?"),
    "gpl-2.0": ("2", "(gnu )?(general public|gpl)( license)?( version| v)? 2( 0)?"),
    "gpl-3.0": ("3", "(gnu )?(general public|gpl)( license)?( version| v)? 3( 0)?"),
    "gpl": ("general", "(gnu )?general public"),
    "gpl-short": ("gpl", "gnu gpl|gpl( ?v?[123])?( 0)?"),
    "lgpl-2.1": ("lesser", "(gnu )?lesser general public( license)?( version| v)? 2 1"),
    "lgpl": ("lesser", "(gnu )?lesser general public"),
    "lgpl-library": ("library", "(gnu )?library general public"),
    "lgpl-short": ("lgpl", "(gnu )?lgpl( ?v?[23])?( [01])?"),
    "gfdl": ("documentation", "(gnu )?free documentation"),
    "apache-1.1": ("1", "apache( software)?( license)?( version| v)? 1 1"),
    "apache-2.0": ("2", "apache( software)?( license)?( version| v)? 2( 0)?"),
    "apache": ("apache", "apache( software)?"),
    "mit": ("mit", "mit"),
    "mit-expat": ("expat", "expat"),
    "mit-x11": ("x11", "(mit )?x11"),
    "bsd-2-clause": ("bsd", "((2|two) clause |simplified |freebsd )bsd|bsd (2|two) clause"),
    "bsd-3-clause": ("bsd", "((3|three) clause |new |modified |revised )bsd|bsd (3|three) clause"),
    "bsd-4-clause": ("bsd", "((4|four) clause |original )bsd|bsd (4|four) clause"),
    "bsd": ("bsd", "bsd"),
    "0bsd": ("bsd", "(zero clause|0) bsd"),
    "isc": ("isc", "isc"),
    "mpl-1.1": ("mozilla", "mozilla public( license)?( version| v)? 1 1"),
    "mpl-2.0": ("mozilla", "mozilla public( license)?( version| v)? 2( 0)?"),
    "mpl": ("mozilla", "mozilla public"),
    "epl-1.0": ("eclipse", "eclipse public( license)?( version| v)? 1( 0)?"),
    "epl-2.0": ("eclipse", "eclipse public( license)?( version| v)? 2( 0)?"),
    "epl": ("eclipse", "eclipse public"),
    "edl": ("eclipse", "eclipse distribution"),
    "cddl": ("common", "common development and distribution"),
    "cpl": ("common", "common public"),
    "cpal": ("attribution", "common public attribution"),
    "eupl": ("european", "european union public"),
    "cecill": ("cecill", "cecill( ?[abc])?"),
    "artistic-1.0": ("artistic", "artistic( license)?( version| v)? 1( 0)?"),
    "artistic-2.0": ("artistic", "artistic( license)?( version| v)? 2( 0)?"),
    "artistic": ("artistic", "(perl )?artistic"),
    "bsl-1.0": ("boost", "boost software"),
    "zlib": ("zlib", "zlib( libpng)?"),
    "libpng": ("libpng", "libpng"),
    "openssl": ("openssl", "openssl"),
    "php": ("php", "php"),
    "python": ("python", "python( software foundation)?"),
    "ruby": ("ruby", "ruby( s)?"),
    "postgresql": ("postgresql", "postgresql"),
    "ofl-1.1": ("font", "(sil )?open font"),
    "unlicense": ("unlicense", "unlicense"),
    "wtfpl": ("wtfpl", "wtfpl"),
    "ms-pl": ("microsoft", "microsoft public"),
    "ms-rl": ("microsoft", "microsoft reciprocal"),
    "osl-3.0": ("open", "open software"),
    "afl-3.0": ("academic", "academic free"),
    "ecl-2.0": ("educational", "educational community"),
    "upl-1.0": ("universal", "universal permissive"),
    "ncsa": ("ncsa", "(university of illinois )?ncsa( open source)?"),
    "odbl": ("database", "open (data commons open )?database"),
    "odc-by": ("commons", "open data commons attribution"),
    "pddl": ("dedication", "public domain dedication and"),
    "cc0-1.0": ("cc0", "(creative commons )?cc0( 1 0)?"),
    "cc-by-nc-nd": ("commons", "creative commons attribution non ?commercial no ?deriv(ative)?s?( works)?( [1-4] 0)?( international)?"),
    "cc-by-nc-sa": ("commons", "creative commons attribution non ?commercial share ?alike( [1-4] 0)?( international)?"),
    "cc-by-nc": ("commons", "creative commons attribution non ?commercial( [1-4] 0)?( international)?"),
    "cc-by-nd": ("commons", "creative commons attribution no ?deriv(ative)?s?( works)?( [1-4] 0)?( international)?"),
    "cc-by-sa": ("commons", "creative commons attribution share ?alike( [1-4] 0)?( international)?"),
    "cc-by": ("commons", "creative commons attribution( [1-4] 0)?( international)?"),
    "creative-commons": ("commons", "creative commons"),
    "cc-by-nc-short": ("nc", "cc by nc( sa| nd)?( [1-4] 0)?"),
    "cc-by-sa-short": ("sa", "cc by sa( [1-4] 0)?"),
    "cc-by-short": ("by", "cc by( [1-4] 0)?"),
}

# Keyword, the expression around a name (the keyword marked by <>), and how sure such a notice is.
FORMS = [
    ("license", "(the )?{name} <license>( agreement)?(( version| v)? [1-4]( [0-9])?)?", 0.9),
    ("licence", "(the )?{name} <licence>( agreement)?(( version| v)? [1-4]( [0-9])?)?", 0.9),
    ("licensed", "<licensed> (to you )?under (the )?(terms of )?(the |a )?{name}( licen[cs]e)?(( version| v)? [1-4]( [0-9])?)?", 1.0),
    ("released", "<released> under (the )?(terms of )?(the |a )?{name}( licen[cs]e)?(( version| v)? [1-4]( [0-9])?)?", 1.0),
    ("distributed", "<distributed> under (the )?(terms of )?(the |a )?{name}( licen[cs]e)?(( version| v)? [1-4]( [0-9])?)?", 1.0),
    ("available", "<available> under (the )?(terms of )?(the |a )?{name}( licen[cs]e)?(( version| v)? [1-4]( [0-9])?)?", 0.9),
    ("spdx", "<spdx> license identifier {name}( [1-4] [0-9])?( only| or later)?", 1.0),
]

# Notices that name no license.
NOTICES = [
    ("all-rights-reserved", "rights", "reserved", "all <rights> reserved", 0.7),
    ("public-domain", "domain", "public", "(in|into|to) the public <domain>", 0.7),
    ("copyright", "copyright", "", "<copyright> (c )?((19|20)[0-9]{2} ?)+", 0.5),
]

# Stands before the keyword in the words around it, so that a rule finds this place and no other.
MARK = "\u0001"

MATCH = "start int, end int, priority int, label string, sure double"


def rules(spark: SparkSession) -> DataFrame:
    """All rules in order: ``keyword``, ``near``, ``expression``, ``priority``, ``label``, ``sure``."""
    rows = [(keyword, near, form.replace("{name}", f"({name})"), label.removesuffix("-short"), sure) for label, (near, name) in NAMES.items() for keyword, form, sure in FORMS]
    rows += [(keyword, near, expression, label, sure) for label, keyword, near, expression, sure in NOTICES]
    marked = [(k, near, f"(?<![^ ]){x.replace('<', MARK).replace('>', '')}(?![^ ])", n, label, sure) for n, (k, near, x, label, sure) in enumerate(rows)]
    return spark.createDataFrame(marked, "keyword string, near string, expression string, priority int, label string, sure double")


def _base(words: Column, at: Column) -> Column:
    """The plain phrase around a keyword, as its first word and label, or null."""

    def word(k: int) -> Column:
        return F.get(words, at + k)

    def place(k: int, label: str) -> Column:
        return F.struct((at + k).alias("start"), F.lit(label).alias("label"))

    gnu = (word(-3) == "gnu") & (word(-2) == "general") & (word(-1) == "public")
    is_license = word(0) == "license"
    return (
        F.when(is_license & gnu, place(-3, "gpl"))
        .when(is_license & (word(-1) == "apache"), place(-1, "apache"))
        .when(is_license & (word(-1) == "mit"), place(-1, "mit"))
        .when((word(0) == "cc") & (word(1) == "by"), place(0, "cc-by"))
    )


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def license_notices(docs: DataFrame) -> DataFrame:
    """Find license phrases and notices in the whole text of each document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``n_words``, ``phrases`` (array of ``start`` and ``label`` for
    each place of a plain phrase) and ``notices`` (array of ``start``, ``end``,
    ``priority``, ``label`` and ``sure`` of the rules' detections after
    suppression, in text order; positions count words from 0). Null and empty
    texts have no words, phrases or notices. Rows that repeat an id must be
    equal in text and repeat the result; rows without an id are left out.
    """
    known = rules(docs.sparkSession)
    keywords = sorted({form[0] for form in FORMS} | {notice[1] for notice in NOTICES} | {"cc"})
    texts = docs.filter("doc_id IS NOT NULL").select("doc_id", words_of(F.coalesce("text", F.lit(""))).alias("words")).withColumn("n_words", F.size("words"))
    wanted = F.split(F.lit(",".join(keywords)), ",")
    at_keywords = F.when(F.arrays_overlap("words", wanted), F.filter(F.sequence(F.lit(0), F.col("n_words") - 1), lambda k: F.array_contains(wanted, F.get("words", k))))
    texts = texts.select("doc_id", "words", "n_words", F.coalesce(at_keywords, F.array().cast("array<int>")).alias("places"))
    around = F.transform(
        "places",
        lambda k: F.struct(
            F.get("words", k).alias("keyword"),
            F.greatest(k - REACH, F.lit(0)).alias("from"),
            F.concat(
                F.array_join(F.slice("words", F.greatest(k - REACH, F.lit(0)) + 1, F.least(k, F.lit(REACH))), " "),
                F.when(k > 0, " ").otherwise(""),
                F.lit(MARK),
                F.array_join(F.slice("words", k + 1, F.lit(REACH + 1)), " "),
            ).alias("words"),
        ),
    )
    phrases = F.filter(F.transform("places", lambda k: _base(F.col("words"), k)), lambda x: x.isNotNull())
    found = saved(texts.select("doc_id", "n_words", phrases.alias("phrases"), around.alias("around")))

    places = found.filter("size(around) > 0").select("doc_id", F.inline("around"))
    tried = places.join(F.broadcast(known), (places["keyword"] == known["keyword"]) & places["words"].contains(known["near"]))  # some 500 rules
    hit = tried.withColumn("match", F.regexp_substr("words", F.col("expression"))).filter("match IS NOT NULL")
    start = F.col("from") + _spaces(F.expr("left(words, instr(words, match) - 1)"))
    matches = hit.select("doc_id", start.alias("start"), (start + _spaces(F.col("match")) + 1).alias("end"), "priority", "label", "sure")
    # In text order, longer first, then by priority: a later detection inside an earlier one goes.
    ordered = F.array_sort(F.collect_set(F.struct("start", (-F.col("end")).alias("back"), "priority", "label", "sure")))
    kept = F.aggregate(
        "ordered",
        F.array().cast(f"array<struct<{MATCH.replace(' ', ':').replace(',:', ',')}>>"),
        lambda seen, x: _resolve(seen, F.struct(x["start"].alias("start"), (-x["back"]).alias("end"), x["priority"].alias("priority"), x["label"].alias("label"), x["sure"].alias("sure"))),
    )
    notices = matches.groupBy("doc_id").agg(ordered.alias("ordered")).select("doc_id", kept.alias("notices"))
    return found.drop("around").join(notices, "doc_id", "left").withColumn("notices", F.coalesce("notices", F.array().cast(notices.schema["notices"].dataType)))


def _resolve(seen: Column, new: Column) -> Column:
    """Add a detection to the ones before it, or let one of two that overlap go."""
    last = F.try_element_at(seen, F.lit(-1))
    return (
        F.when(last.isNull() | (new["start"] >= last["end"]), F.concat(seen, F.array(new)))
        .when((new["end"] <= last["end"]) | (last["priority"] <= new["priority"]), seen)
        .otherwise(F.concat(F.slice(seen, F.lit(1), F.size(seen) - 1), F.array(new)))
    )


def license_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """License labels of every stored document, with the places of plain phrases."""
    found = license_notices(read_table(spark, table_dir, "documents"))
    plain = F.array_distinct("phrases.label")
    return found.select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").cast("long").alias("first_word"),
        F.array_max("phrases.start").cast("long").alias("last_word"),
        F.array_join(F.array_sort(plain), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(plain, F.col("notices.label"))), ",").alias("labels"),
        F.greatest(F.coalesce(F.array_max("notices.sure"), F.lit(0.0)), F.when(F.size("phrases") > 0, 0.8).otherwise(0.0)).alias("score"),
    )
