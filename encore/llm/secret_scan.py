"""Credentials left in documents, told from look-alikes by a random forest.

A candidate is a run of 16 or more letters, digits and ``_ + / -`` with a digit in it, such runs
joined by full stops, the password of an address, the body of a private key, or any
value, however short and of whatever characters, that is assigned to a name such as ``password``
or stands in quotes after it. Most are harmless: checksums, record numbers, file paths, words
joined by hyphens, placeholders. A random forest, fitted
on labelled findings, removes those. It looks at a candidate's length, at how often its
characters change between lower case, upper case, digits and others, at how much of it is made of
words that the documents themselves use, at signs of a path or address around it, and at the
words before and after it.

Every step is a DataFrame expression or a join; the forest is trained and applied by Spark.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.tables import written

RUN = r"(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+"
CANDIDATE = rf"(?<![A-Za-z0-9_+/-]){RUN}(?:\.{RUN})*+={{0,2}}"
#: The password in an address that holds a name and a password, and the lines of a private key. The first
#: condition of each looks at one character, which rules out nearly all places at once.
LOGIN = r"(?<=:)(?<=[a-z]://[^\s:/@]{0,60}:)[^\s/@]++(?=@[A-Za-z0-9])"
KEY_BODY = r"(?<=[-\n\r])(?<=PRIVATE KEY-----\s{0,2})[A-Za-z0-9+/=][A-Za-z0-9+/=\s]{15,}+(?=-----END)"
#: A name that holds a credential word, and what stands between it and its value.
NAMED = (
    r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{0,40}?"
    r"(?i:passw(?:or)?d|passwd|passphrase|pwd|secret|token|credential|(?:api|access|private|auth)[_-]?key)"
    r"(?:s|[_-][A-Za-z0-9_-]{1,40}|[A-Z0-9][A-Za-z0-9_]{0,40})?+[\"'`\]]{0,2}"
)
ASSIGNED = r"\s{0,3}(?:=>|:=|={1,3}|:)\s{0,3}"
QUOTE = r"""(?:"(?=[^"\n]++")|'(?=[^'\n]++'))"""
#: A value in quotes is taken whole; one without them ends at white space or a separator.
VALUE = r"""(?<=")[^"\n]++(?=")|(?<=')[^'\n]++(?=')|[^\s"'`,;&<>]*[^\s"'`,;&<>.:)\]}]"""
NAMED_VALUE = rf"({NAMED}(?:(?:{ASSIGNED}|\s{{1,3}}){QUOTE}|{ASSIGNED}))({VALUE})"
#: Characters of text kept before and after a candidate.
AROUND = 60
#: A word belongs to the dictionary when this many documents use it.
MIN_DOCUMENTS = 3
#: Words that name a credential, and words that name something harmless of the same shape.
SECRET_WORDS = r"token|secret|passw(or)?d|passwd|pwd|api[_-]?key|access[_-]?key|private[ _-]?key|auth|bearer|credential"
HARMLESS_WORDS = r"sha-?\d*|md5|commit|checksum|digest|etag|uuid|guid|hash|revision|build|order|invoice|isbn|card|phone|session"
MIN_PROBABILITY = 0.5
TREES = 40
DEPTH = 8
SEED = 5

#: Private-use characters that enclose candidates while a text is taken apart.
OPEN, CLOSE = "\ue000", "\ue001"


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_hash, start, candidate, before, after) for every candidate in the whole texts."""
    text = F.translate(F.col(text_col), OPEN + CLOSE, "??")
    marked = F.regexp_replace(text, f"{NAMED_VALUE}|({LOGIN}|{KEY_BODY}|{CANDIDATE})", f"$1{OPEN}$2$3{CLOSE}")
    given = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.split(marked, OPEN).alias("parts"))
    # Each part but the first is a candidate with the text that follows it.
    pairs = F.arrays_zip(F.col("parts").alias("part"), F.concat(F.array(F.lit("")), F.col("parts")).alias("previous"))
    parts = given.where(F.size("parts") > 1).select("id", "text_hash", F.posexplode(pairs).alias("n", "x")).distinct()
    so_far = Window.partitionBy("id", "text_hash").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    part = F.col("x.part")
    length = F.length(part) - F.when(F.col("n") > 0, 1).otherwise(0)  # without the closing mark
    placed = parts.where(part.isNotNull()).select(
        "id",
        "text_hash",
        "n",
        F.sum(length).over(so_far).alias("start"),
        F.substring_index(part, CLOSE, 1).alias("candidate"),
        F.right(F.translate("x.previous", CLOSE, ""), F.lit(AROUND)).alias("before"),
        F.left(F.substring_index(part, CLOSE, -1), F.lit(AROUND)).alias("after"),
    )
    return placed.where("n > 0").drop("n")


def dictionary(docs: DataFrame, text_col: str = "text", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(word): words of three letters or more, a to z, that ``min_documents`` documents use."""
    words = F.array_distinct(F.split(F.lower(text_col), "[^a-z]+"))
    used = docs.select(F.explode(words).alias("word")).where(F.length("word") >= 3)
    return used.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents).select("word")


def _coverage(found: DataFrame, words: DataFrame) -> DataFrame:
    """``found`` with ``covered``: the share of each candidate's characters in dictionary words."""
    parts = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("candidate"), F.lit("[a-z]{3,}"), F.lit(0))))
    distinct = found.select("candidate").distinct()
    known = distinct.select("candidate", parts.alias("word")).join(words, "word")
    share = known.groupBy("candidate").agg(F.sum(F.length("word")).alias("letters"))
    joined = found.join(share, "candidate", "left")
    return joined.withColumn("covered", F.least(F.lit(1.0), F.coalesce("letters", F.lit(0)) / F.length("candidate"))).drop("letters")


def _changes(value: Column) -> Column:
    """How often neighbouring characters are of different kinds."""
    kinds = ("a-z", "A-Z", "0-9")
    return sum((F.regexp_count(value, F.lit(f"[{k}](?=[^{k}])")) for k in kinds), F.lit(0))


def _features() -> dict[str, Column]:
    value, size = F.col("candidate"), F.length("candidate")
    before, after = F.lower("before"), F.lower("after")
    share = lambda kind: F.regexp_count(value, F.lit(kind)) / size
    near = lambda text, words: F.regexp_count(text, F.lit(words)).cast("double")
    return {
        "size": size.cast("double"),
        "changes": _changes(value) / size,
        "digits": share("[0-9]"),
        "upper": share("[A-Z]"),
        "other": share("[^A-Za-z0-9]"),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / size,
        # Random text seldom repeats a kind of character; numbers and names made of words do.
        "longest_number": F.array_max(F.transform(F.split(value, "[^0-9]+"), F.length)) / size,
        "hexadecimal": F.lower(value).rlike("^[0-9a-f]+$").cast("double"),
        "covered": F.col("covered"),
        "slashes": share("/"),
        "address": before.rlike(r"(://|www\.|[/.\\@])[^\s]*$").cast("double"),
        "login": (before.rlike("://[^\\\\s/@]*:$") & after.startswith("@")).cast("double"),
        "dots": share("[.]"),
        "extension": after.rlike(r"^\.[a-z]{1,5}\b|^@").cast("double"),
        "assigned": before.rlike("""[=:]\\s*["'`]?$""").cast("double"),
        "quoted": (before.rlike("""["'`]$""") & after.rlike("""^["'`]""")).cast("double"),
        "secret_word": near(F.right(before, F.lit(32)), SECRET_WORDS),
        "harmless_word": near(F.right(before, F.lit(32)), HARMLESS_WORDS),
        "secret_after": near(F.left(after, F.lit(24)), SECRET_WORDS),
    }


def _assembled(found: DataFrame) -> DataFrame:
    features = _features()
    rows = found.withColumns({f"_{k}": F.coalesce(v, F.lit(0.0)) for k, v in features.items()})
    return VectorAssembler(inputCols=[f"_{k}" for k in features], outputCol="features").transform(rows).drop(*[f"_{k}" for k in features])


def scan(
    docs: DataFrame,
    findings: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """(id_col, start, length, candidate, probability) of every credential found in ``docs``.

    ``findings`` holds labelled examples: ``text``, the ``value`` found in it, and ``secret``,
    1 for a credential and 0 for a false alarm. It must hold both. ``start`` counts characters
    from 0. Null and empty texts hold nothing. Rows that repeat an id and its text count once;
    rows with a null id are scanned like others.
    """
    words = written(dictionary(docs, text_col), "dictionary")
    labelled = findings.select(F.xxhash64("text", "value").alias("id"), "text", "value", F.col("secret").cast("double").alias("label"))
    known = candidates(labelled, "id", "text").join(labelled.select("id", "value", "label").distinct(), "id")
    known = _coverage(known.where(F.col("candidate") == F.col("value")), words)
    train = written(_assembled(known).select("features", "label"), "labelled-findings")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(train.coalesce(1))
    found = _coverage(written(candidates(docs, id_col, text_col), "candidates"), words)
    scored = forest.transform(_assembled(found)).withColumn("probability", vector_to_array("probability")[1])
    return scored.where(F.col("probability") >= min_probability).select(
        F.col("id").alias(id_col), F.col("start").cast("long"), F.length("candidate").alias("length"), "candidate", "probability"
    )
