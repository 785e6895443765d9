"""Find passwords, access keys and other random strings in texts, with Spark functions only.

Patterns find secrets by their setting.  Two character Markov models, one of
random strings and one of ordinary identifiers, find the rest: a long string
is a secret if the first model explains it far better than the second.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order in which spans that start together are listed.
KINDS = ["assign", "access", "hex", "random"]
ASSIGN = (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: What the Markov models judge: long runs of key characters that hold a digit.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Log-likelihood ratio from which a string counts as random: secrets are about one in 100,000 strings.
THRESHOLD = 11.5

#: Matches whose places are counted together.
RUN = 256

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"

#: Words of which the labelled ordinary identifiers are put together.
ORDINARY = """
account action address amount application archive article attribute background balance batch billing
browser buffer button cache calendar callback category channel checkout client cluster column command
comment component config connection container content controller counter country customer dashboard
database default delivery deploy description desktop detail device directory document domain download
driver element email employee encoding endpoint engine entity environment error event exchange export
factory feature field filter folder format frontend function gallery gateway generator global group
handler header history image import index input instance interface internal inventory invoice item
journal keyboard language layout library license listener location login manager message metadata method
migration module monitor network notification number object operation option order output package page
parameter parser partition password path payment performance permission pipeline platform plugin policy
position preview primary process product profile project property protocol provider public query queue
record reference register release report request resource response result review router schedule schema
script search security segment service session setting shipping source standard state storage stream
style summary support system table target template terminal thread ticket timeline token toolbar tracking
transaction transfer translation update upload user utility validation value version video view warehouse
widget window workflow workspace
""".split()


def labelled_samples(spark: SparkSession, size: int = 4000) -> DataFrame:
    """Labelled strings: ``size`` random ones (base 64 and hexadecimal digests) and as many ordinary ones.

    Ordinary ones are three words and a number in the usual spellings.
    """
    ids = spark.range(size)
    word = lambda salt: F.element_at(F.split(F.lit(" ".join(ORDINARY)), " "),
                                     (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(ORDINARY))) + 1).cast("int"))
    number = F.pmod(F.xxhash64("id", F.lit("number")), F.lit(2100)).cast("string")
    joined = [F.concat_ws(mark, word("a"), word("b"), word("c"), number) for mark in "_-/"]
    camel = F.concat(word("a"), F.initcap(word("b")), F.initcap(word("c")), number)
    upper = F.upper(joined[0])
    kind = F.col("id") % 5
    ordinary = F.when(kind == 0, joined[0]).when(kind == 1, joined[1]).when(kind == 2, joined[2]) \
        .when(kind == 3, camel).otherwise(upper)
    digest = F.sha2(F.concat(F.lit("sample"), F.col("id").cast("string")), 256)
    random = F.when(kind == 0, digest).otherwise(F.base64(F.unhex(digest)))
    return (ids.select(ordinary.alias("string"), F.lit(0).alias("random"))
            .unionByName(ids.select(random.alias("string"), F.lit(1).alias("random"))))


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of every character pair, row by row of the alphabet.

    Both models are first-order chains with one added count per pair; only
    the pair counts, at most the square of the alphabet, reach the driver.
    """
    pairs = (samples.where(F.length("string") > 1)
             .select("random", "string", F.explode(F.sequence(F.lit(1), F.length("string") - 1)).alias("i"))
             .select("random", F.instr(F.lit(ALPHABET), F.expr("substring(string, i, 1)")).alias("a"),
                     F.instr(F.lit(ALPHABET), F.expr("substring(string, i + 1, 1)")).alias("b"))
             .where("a > 0 and b > 0").groupBy("random", "a", "b").count().collect())
    n = len(ALPHABET)
    counts = {kind: [[1.0] * n for _ in range(n)] for kind in (0, 1)}
    for row in pairs:
        counts[row["random"]][row["a"] - 1][row["b"] - 1] += row["count"]
    share = {kind: [[c / sum(line) for c in line] for line in table] for kind, table in counts.items()}
    return [log(r / o) for line_r, line_o in zip(share[1], share[0]) for r, o in zip(line_r, line_o)]


def log_ratio(string: Column, ratios: list[float]) -> Column:
    """How much better the random model explains a string of the alphabet, in natural logarithms."""
    table = F.split(F.lit(",".join(f"{r:.5f}" for r in ratios)), ",").cast("array<double>")
    places = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("total"))
    ratio = lambda done, c: F.when(done["last"] > 0, F.element_at(table, (done["last"] - 1) * len(ALPHABET) + c))
    return F.aggregate(F.filter(places, lambda c: c > 0), start, lambda done, c: F.struct(
        c.alias("last"), (done["total"] + F.coalesce(ratio(done, c), F.lit(0.0))).alias("total")), lambda x: x["total"])


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def located(text: Column, pattern: str, group: int = 0) -> Column:
    """Matches of a pattern as (start, end, value of ``group``), counted in code points.

    Splitting at the pattern gives the gaps, whose lengths place the matches.
    """
    every = lambda g: F.regexp_extract_all(text, F.lit(pattern), F.lit(g))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), every(0).alias("whole"), every(group).alias("value"))
    kind = "array<struct<start:int,end:int,value:string>>"
    none = F.array().cast(kind)
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))

    def step(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["whole"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(part["whole"].isNull(), done["found"]).otherwise(
            F.concat(done["found"], F.array(span))).alias("found"))

    def moved(span: Column, by: Column) -> Column:
        return F.struct((span["start"] + by).alias("start"), (span["end"] + by).alias("end"), span["value"].alias("value"))

    def joined(done: Column, run: Column) -> Column:
        return F.struct((done["at"] + run["at"]).alias("at"), F.concat(done["begins"], F.array(done["at"])).alias("begins"))

    # Lists grow by copying, so places are counted within short runs of matches, and then the runs are moved.
    runs = lambda every: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(every) - 1) / RUN).cast("int")),
        lambda i: F.aggregate(F.slice(every, i * RUN + 1, F.lit(RUN)), start, step))
    begins = lambda found: F.aggregate(found, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("begins")),
                                       joined, lambda x: x["begins"])
    placed = bound(bound(parts, runs), lambda found: F.flatten(F.zip_with(
        found, begins(found), lambda run, begin: F.transform(run["found"], lambda span: moved(span, begin)))))
    return F.when(text.rlike(pattern), placed).otherwise(none)


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"]), s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, ratios: list[float], id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Counts and code-point spans of secrets for every row of ``docs``.

    Whole texts are searched where they are read, without a shuffle.  Null and
    empty texts have no spans; null ids and repeated rows pass through.
    ``base_sha256`` is the digest of the pattern spans; ``spans`` lists all.
    """
    text = F.col("text")
    tagged = lambda spans, kind: F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind) + 1).alias("kind"), s["end"].alias("end")))
    rows = docs.select(docs[id_column].alias("id"), F.coalesce(docs[text_column], F.lit("")).alias("text"))
    found = rows.select(
        "id",
        F.filter(located(text, ASSIGN, 2), lambda s: F.length(s["value"]) >= 8).alias("assign"),
        located(text, ACCESS).alias("access"), located(text, HEX).alias("hex"),
        F.filter(located(text, CANDIDATE), lambda s: s["value"].rlike("[0-9]") & (
            log_ratio(s["value"], ratios) > THRESHOLD)).alias("random"))
    spans = found.select(
        "id", *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS[:3]),
        F.concat(*(tagged(F.col(k), k) for k in KINDS[:3])).alias("base"), tagged(F.col("random"), "random").alias("random"))
    new = F.filter("random", lambda r: ~F.exists("base", lambda b: (r["start"] < b["end"]) & (b["start"] < r["end"])))
    return spans.select(F.col("id").alias(id_column), *(f"n_{k}" for k in KINDS[:3]),
                        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.concat("base", new)).alias("spans"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document under ``root``."""
    ratios = train_ratios(labelled_samples(spark))
    return secret_report(spark.read.parquet(f"{root}/documents.parquet"), ratios)
