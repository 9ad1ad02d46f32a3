"""The secret scan over the documents, with labelled findings made up for it.

The tables hold no labelled findings, so these are made here: lines with a credential or a
look-alike are put into pieces of the documents' own texts, and into common words, so that there are
examples even for a few short documents. All values are made up from hashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import secret_scan
from encore.llm.tables import read_table

#: Each of about this many documents lends its words to every example line.
DOCUMENTS = 300
#: Surroundings made of common words, and the words.
COMMON = 60
COMMON_WORDS = (
    "about after again because before between could every first found great house large little never "
    "number other people place should small still their there these thing think three under water where "
    "which world would write years using value server config update please check start"
).split()

HEX40, HEX64, HEX32 = "substr(h, 1, 40)", "h", "substr(h, 9, 32)"
BASE40 = "substr(translate(base64(unhex(h)), '=', '0'), 1, 40)"
MIXED = "translate(base64(unhex(h)), '+/=', 'xyz')"
CAPITALS = "upper(translate(substr(conv(substr(h, 1, 15), 16, 36) || conv(substr(h, 16, 15), 16, 36), 1, 22), '_', 'Q'))"
UUID = "concat_ws('-', substr(h,1,8), substr(h,9,4), substr(h,13,4), substr(h,17,4), substr(h,21,12))"
DIGITS16 = "lpad(cast(abs(xxhash64(h)) % 10000000000000000 as string), 16, '7')"
WORDS = "concat_ws('-', w[1], w[2], w[3], w[4], cast(abs(hash(h)) % 900 + 100 as string))"
PATH = "concat_ws('/', 'files', w[1], '2024', w[2], w[3])"

#: A word with changed letters and a number, one broken up by symbols, and letters alone.
SHORT = "concat(initcap(translate(substr(w[1], 1, 6), 'aeo', '430')), substr(h, 1, 3), cast(abs(hash(h)) % 90 + 10 as string))"
SYMBOLS = "concat(substr(h, 1, 3), '@', initcap(substr(w[2], 1, 4)), '#', substr(h, 5, 2), '!', upper(substr(h, 9, 2)))"
LETTERS = "translate(substr(h, 1, 24), '0123456789', 'GhJkLmNpQr')"

#: (text before, value as SQL over h, a hash, and w, some words, text after, whether it is secret)
LINES = [
    ('token = "', HEX40, '"', 1),
    ("Token: '", f"upper({HEX32})", "',", 1),
    ("ACCESS_TOKEN=", f"upper({HEX64})", ";", 1),
    ('password = "', SHORT, '"', 1),
    ("DB_PASSWORD='", SYMBOLS, "';", 1),
    ("passwd: ", SYMBOLS, "", 1),
    ("pwd=", SHORT, ",", 1),
    ('api_key: "', LETTERS, '"', 1),
    ("client_secret = ", LETTERS, "", 1),
    ("password: ", "w[1]", "", 0),
    ('token = "', "w[2]", '"', 0),
    ("secret: ", "w[3]", ".", 0),
    ('password "', "concat_ws(' ', w[1], w[2], w[3])", '"', 0),
    ("password = ", "concat('${', upper(w[1]), '}')", "", 0),
    ("api_key=", "'xxxxxxxx'", "", 0),
    ("tokens: ", "cast(abs(hash(h)) % 5000 as string)", "", 0),
    ("token: ", HEX32, "", 1),
    ('api_key = "', BASE40, '"', 1),
    ("api-key: ", HEX32, "", 1),
    ("secret=", BASE40, "", 1),
    ("password: ", "substr(translate(base64(unhex(h)), '+/=', 'xyz'), 1, 18)", "", 1),
    ("Authorization: Bearer ", BASE40, "", 1),
    ("aws_secret_access_key = ", BASE40, "", 1),
    ("access token ", "concat('tk_', substr(h, 1, 36))", "", 1),
    # Random text without a credential word beside it.
    ("", f"substr({MIXED}, 1, 24)", "", 1),
    ("use ", f"substr({MIXED}, 1, 40)", " here", 1),
    ("", f"concat('pk_live_', substr({MIXED}, 1, 24))", "", 1),
    ("", f"concat('sq-', substr({MIXED}, 1, 32))", ",", 1),
    ("id ", CAPITALS, "", 1),
    ("", f"concat('RX', {CAPITALS})", ".", 1),
    ("cookie ", f"concat_ws('.', substr({MIXED}, 1, 20), substr({MIXED}, 3, 38), substr({MIXED}, 5, 27))", "", 1),
    ("ftp://backup:", SHORT, "@files.example.org/", 1),
    ("https://reader:", "substr(h, 1, 9)", "@example.org", 1),
    ("https://", "concat(w[1], '.example.org/', w[2], '/20240131/page-000123')", "", 0),
    ("integrity=sha384-", f"substr({MIXED}, 1, 43)", "", 0),
    ("commit ", HEX40, "", 0),
    ("sha256: ", HEX64, "", 0),
    ("md5 = ", HEX32, "", 0),
    ("checksum \"", f"upper({HEX40})", '"', 0),
    ("", HEX40, ".html", 0),
    ("id ", UUID, "", 0),
    ("uuid: ", UUID, "", 0),
    ("", DIGITS16, "", 0),
    ("card ", DIGITS16, "", 0),
    ("see ", WORDS, "", 0),
    ("", PATH, ".txt", 0),
    ("https://example.org/", PATH, "", 0),
    ("token = ", WORDS, "", 0),
    ("key: ", "concat(w[1], '_', w[2], '_', w[3], '_placeholder_1')", "", 0),
]


def labelled_findings(docs: DataFrame) -> DataFrame:
    """(text, value, secret): every example line inside the words of some documents."""
    count = docs.count()
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    some = docs.where(turn < int((1 << 30) * min(1.0, DOCUMENTS / max(count, 1))))
    words = F.slice(F.regexp_extract_all("text", F.lit(r"\p{L}{3,12}"), F.lit(0)), 1, 16)
    some = some.select(F.xxhash64("doc_id").alias("doc_id"), words.alias("w")).where(F.size("w") == 16)
    mixed = F.transform(F.array(*map(F.lit, COMMON_WORDS)), lambda w: F.struct(F.xxhash64("id", w).alias("place"), w.alias("word")))
    common = docs.sparkSession.range(COMMON).select(
        F.col("id").alias("doc_id"), F.slice(F.transform(F.array_sort(mixed), lambda x: x["word"]), 1, 16).alias("w")
    )
    some = some.unionByName(common)
    # One pass over the documents makes all lines: each picks its value by its number.
    examples = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(b).alias("before"), F.lit(a).alias("after"), F.lit(y).alias("secret")) for k, (b, _, a, y) in enumerate(LINES)])
    union = some.select("doc_id", "w", F.explode(examples).alias("x")).select("doc_id", "w", "x.*")
    union = union.withColumn("h", F.sha2(F.concat_ws(" ", F.col("doc_id").cast("string"), F.col("k").cast("string")), 256))
    value = F.coalesce(*[F.when(F.col("k") == k, F.expr(v)) for k, (_, v, _, _) in enumerate(LINES)])
    union = union.select(
        F.concat_ws(" ", F.slice("w", 1, 8)).alias("left"), "before", value.alias("value"), "after",
        F.concat_ws(" ", F.slice("w", 9, 8)).alias("right"), "secret",
    )
    text = F.concat("left", F.lit(" "), "before", "value", "after", F.lit(" "), "right")
    return union.select(text.alias("text"), "value", "secret")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every credential in the documents, with its place and probability."""
    docs = read_table(spark, folder, "documents")
    return secret_scan.scan(docs, labelled_findings(docs))
