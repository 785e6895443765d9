"""Crash narratives: curation, cleaning, term statistics, TF-IDF and classifiers.

Every text step is a Column expression over whole narratives (regular
expressions, ``split``, higher-order array functions), so it runs inside the
JVM and scales with the number of documents.  Corpus-wide statistics (term
and document counts) are ordinary ``groupBy`` aggregates on exploded terms.
Anything sent to all rows is bounded by a parameter, not by the data: the
vocabulary holds at most ``V`` ids and the TF-IDF dictionary at most
``max_terms`` terms, and both are picked with a top-k that Spark runs as a
per-task limit before one merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import hash_unit
from riskframe.plans.scores import _auc_terms, score_counts
from riskframe.sources import read_table

UNKNOWN = 9999
WEATHER_COLUMNS = [f"WEATHER{i}" for i in range(1, 9)]
# Function words dropped before term statistics (the default stop list).
STOPWORDS = ["a", "an", "the", "and", "or", "of", "to", "in", "on", "at", "was", "were", "is",
             "by", "with", "for", "from", "that", "it", "its", "as", "be"]
# Weather keywords found in narratives and the weather code each one stands for.
WEATHER_KEYWORDS = [("clear", 1), ("rain", 2), ("snow", 3), ("fog", 4), ("sleet", 2),
                    ("cloudy", 1)]
TAG = "<[^>]*>"
EMOTICON = "[:;=]-?[)(DP]"
NON_WORD = "[^\\p{L}\\p{N}_]+"


# --- curation ----------------------------------------------------------------------------

def tidy_narrative(c: Column) -> Column:
    """Tags removed, white-space runs collapsed to one blank, ends trimmed."""
    return F.trim(F.regexp_replace(F.regexp_replace(c, TAG, ""), "\\s+", " "))


def known(c: str) -> Column:
    return F.when(F.col(c) != UNKNOWN, F.col(c)).alias(c)


def curate_accident_reports_of(raw: DataFrame) -> DataFrame:
    """One row per case with tidy narratives, 9999 read as unknown and the weather codes."""
    codes = F.array(*[F.col(c) for c in WEATHER_COLUMNS])
    weather = F.array_sort(F.array_distinct(
        F.filter(codes, lambda x: x.isNotNull() & (x != 0) & (x != UNKNOWN))))
    once = raw.dropDuplicates(["SCASEID"])
    return once.select(
        "SCASEID", tidy_narrative(F.col("SUMMARY_EN")).alias("text_en"),
        tidy_narrative(F.col("SUMMARY_GE")).alias("text_ge"),
        known("NUMTOTV"), known("INJSEVA"), known("INJSEVB"),
        weather.cast("array<int>").alias("weather_codes"))


def repeated_cases(raw: DataFrame) -> DataFrame:
    """Cases delivered more than once, with the number of copies."""
    return raw.groupBy("SCASEID").agg(F.count(F.lit(1)).alias("copies")) \
        .filter(F.col("copies") > 1)


def curate_accident_reports_job(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    raw = read_table(spark, root, "accident_reports")
    repeated_cases(raw).write.mode("overwrite").parquet(f"{out_dir}/repeated_cases")
    curate_accident_reports_of(raw).write.mode("overwrite").parquet(f"{out_dir}/accident_reports")
    return spark.read.parquet(f"{out_dir}/accident_reports")


def curated_reports(spark: SparkSession, root: str) -> DataFrame:
    return curate_accident_reports_of(read_table(spark, root, "accident_reports"))


def curate_accident_reports(spark: SparkSession, root: str) -> DataFrame:
    from riskframe.session import run_folder
    return curate_accident_reports_job(spark, root, run_folder(spark, "accident-reports"))


# --- cross table -------------------------------------------------------------------------

def claim_crosstab_of(curated: DataFrame, cap: int = 4) -> DataFrame:
    """Cells, row totals, column totals and the grand total of vehicles by injury severity."""
    cells = curated.select(F.least(F.col("NUMTOTV"), F.lit(cap)).alias("numtotv"),
                           F.col("INJSEVA").alias("injsev"))
    cube = cells.cube("numtotv", "injsev").agg(
        F.count(F.lit(1)).alias("n"), F.grouping("numtotv").alias("_gn"),
        F.grouping("injsev").alias("_gi"))
    cube = cube.select("numtotv", "injsev", (F.col("_gi") == 1).alias("is_row_total"),
                       (F.col("_gn") == 1).alias("is_col_total"), "n")
    rows = cube.filter(F.col("is_row_total") & ~F.col("is_col_total")) \
        .select(F.col("numtotv").alias("_rn"), F.col("n").alias("_row_n"))
    grand = cube.filter(F.col("is_row_total") & F.col("is_col_total")) \
        .select(F.col("n").alias("_grand"))
    j = cube.join(F.broadcast(rows), cube["numtotv"].eqNullSafe(rows["_rn"]) &
                  ~cube["is_col_total"], "left").crossJoin(F.broadcast(grand))
    share = (F.when(F.col("is_row_total"), F.lit(1.0))
             .when(F.col("is_col_total"), F.col("n") / F.col("_grand"))
             .otherwise(F.col("n") / F.col("_row_n")))
    return j.select("numtotv", "injsev", "is_row_total", "is_col_total", "n",
                    share.alias("share"))


def claim_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return claim_crosstab_of(curated_reports(spark, root))


# --- cleaning and tokens -----------------------------------------------------------------

def clean_column(c: Column) -> Column:
    """Tags stripped, lower case, non-word runs to one blank, emoticons appended."""
    untagged = F.regexp_replace(c, TAG, "")
    emoticons = F.transform(F.regexp_extract_all(untagged, F.lit(EMOTICON), 0),
                            lambda e: F.regexp_replace(e, "-", ""))
    words = F.trim(F.regexp_replace(F.lower(untagged), NON_WORD, " "))
    parts = F.filter(F.concat(F.array(words), emoticons), lambda x: x != "")
    return F.when(c.isNotNull(), F.array_join(parts, " "))


def clean_text_of(curated: DataFrame) -> DataFrame:
    return curated.select("SCASEID", clean_column(F.col("text_en")).alias("clean_en"),
                          clean_column(F.col("text_ge")).alias("clean_ge"))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    return clean_text_of(curated_reports(spark, root))


def tokens_of(c: Column) -> Column:
    """Blank-separated tokens with empty ones dropped."""
    return F.filter(F.split(c, " "), lambda t: t != "")


def drop_stopwords(tokens: Column, stopwords: Sequence[str] = STOPWORDS) -> Column:
    stop = F.array(*[F.lit(w) for w in stopwords])
    return F.filter(tokens, lambda t: ~F.array_contains(stop, t))


def vocabulary_of(cleaned: DataFrame, size: int = 10_000) -> DataFrame:
    """Token counts and document counts; ids 1..size for the most frequent tokens."""
    per_doc = cleaned.select("SCASEID", F.explode(tokens_of(F.col("clean_en"))).alias("token")) \
        .groupBy("token", "SCASEID").agg(F.count(F.lit(1)).alias("_c"))
    counts = per_doc.groupBy("token").agg(F.sum("_c").alias("count"),
                                          F.count(F.lit(1)).alias("docs"))
    top = counts.orderBy(F.desc("count"), F.asc("token")).limit(size)
    ids = top.select("token", F.row_number().over(
        Window.orderBy(F.desc("count"), F.asc("token"))).cast("int").alias("id"))
    return counts.join(F.broadcast(ids), "token", "left") \
        .select("token", F.col("count").cast("long").alias("count"),
                F.col("docs").cast("long").alias("docs"), "id")


def vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return vocabulary_of(clean_text(spark, root))


def remove_stopwords_of(cleaned: DataFrame, column: str = "clean_en",
                        stopwords: Sequence[str] = STOPWORDS) -> DataFrame:
    toks = tokens_of(F.col(column))
    kept = drop_stopwords(toks, stopwords)
    return cleaned.select("SCASEID", kept.alias("tokens"),
                          (F.size(toks) - F.size(kept)).cast("int").alias("removed"))


def remove_stopwords(spark: SparkSession, root: str) -> DataFrame:
    return remove_stopwords_of(clean_text(spark, root))


def text_statistics_of(curated: DataFrame, stopwords: Sequence[str] = STOPWORDS) -> DataFrame:
    words = F.filter(F.split(F.col("text_en"), " "), lambda t: t != "")
    n = F.size(words)
    letters = F.aggregate(words, F.lit(0), lambda acc, w: acc + F.char_length(w))
    stop = F.array(*[F.lit(w) for w in stopwords])
    stops = F.size(F.filter(words, lambda w: F.array_contains(stop, F.lower(w))))
    return curated.select(
        "SCASEID", n.cast("int").alias("words"),
        F.char_length("text_en").cast("int").alias("chars"),
        F.when(n > 0, letters / n).alias("mean_word_len"), stops.cast("int").alias("stopwords"))


def text_statistics(spark: SparkSession, root: str) -> DataFrame:
    return text_statistics_of(curated_reports(spark, root))


# --- TF-IDF ------------------------------------------------------------------------------

def unigrams_and_bigrams(tokens: Column) -> Column:
    n = F.size(tokens)
    pairs = F.greatest(n - 1, F.lit(0))
    bigrams = F.zip_with(F.slice(tokens, 1, pairs), F.slice(tokens, 2, pairs),
                         lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(tokens, bigrams)


def term_dictionary(docs: DataFrame, max_df: float = 0.9, max_terms: int = 20_000) -> DataFrame:
    """Kept terms with document frequency, idf and a 0-based index.

    ``docs`` has ``SCASEID`` and ``terms``.  Terms in more than ``max_df`` of
    the documents are dropped, then the ``max_terms`` most frequent are kept
    (ties by term).  idf is ``ln((1 + n) / (1 + df)) + 1``.
    """
    n_docs = docs.agg(F.count(F.lit(1)).alias("_n"))
    tf = docs.select("SCASEID", F.explode("terms").alias("term")) \
        .groupBy("SCASEID", "term").agg(F.count(F.lit(1)).alias("tf"))
    stats = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total"))
    stats = stats.crossJoin(F.broadcast(n_docs)).filter(F.col("df") <= F.lit(max_df) * F.col("_n"))
    top = stats.orderBy(F.desc("total"), F.asc("term")).limit(max_terms)
    w = Window.orderBy(F.desc("total"), F.asc("term"))
    return top.select("term", "df", "total",
                      (F.ln((F.col("_n") + 1) / (F.col("df") + 1)) + 1).alias("idf"),
                      (F.row_number().over(w) - 1).cast("int").alias("index"))


def tfidf_weights(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Long (SCASEID, term, weight): count times idf, L2-normalised per document."""
    tf = docs.select("SCASEID", F.explode("terms").alias("term")) \
        .groupBy("SCASEID", "term").agg(F.count(F.lit(1)).alias("tf"))
    raw = tf.join(F.broadcast(terms.select("term", "idf")), "term") \
        .select("SCASEID", "term", (F.col("tf") * F.col("idf")).alias("_w"))
    norms = raw.groupBy("SCASEID").agg(F.sqrt(F.sum(F.col("_w") * F.col("_w"))).alias("_norm"))
    return raw.join(norms, "SCASEID").select("SCASEID", "term",
                                             (F.col("_w") / F.col("_norm")).alias("weight"))


def term_docs(cleaned: DataFrame, column: str = "clean_en") -> DataFrame:
    """Documents with a non-null text as (SCASEID, terms) after stopword removal."""
    kept = remove_stopwords_of(cleaned.filter(F.col(column).isNotNull()), column)
    return kept.select("SCASEID", unigrams_and_bigrams(F.col("tokens")).alias("terms"))


def tfidf_of(cleaned: DataFrame) -> DataFrame:
    docs = term_docs(cleaned)
    return tfidf_weights(docs, term_dictionary(docs))


def tfidf(spark: SparkSession, root: str) -> DataFrame:
    return tfidf_of(clean_text(spark, root))


class TfidfFeaturizer:
    """Fixed term dictionary and idf, applied with MLlib's JVM transformers.

    ``CountVectorizerModel.from_vocabulary`` counts the dictionary's terms,
    ``ElementwiseProduct`` multiplies by idf and ``Normalizer`` divides by the
    L2 norm, which is exactly :func:`tfidf_weights` as a sparse vector.
    """

    def __init__(self, terms: DataFrame):
        rows = terms.orderBy("index").select("term", "idf").collect()
        self.vocabulary = [r.term for r in rows]
        self.idf = [float(r.idf) for r in rows]

    def transform(self, docs: DataFrame, terms_col: str = "terms",
                  output: str = "features") -> DataFrame:
        counts = CountVectorizerModel.from_vocabulary(self.vocabulary, inputCol=terms_col,
                                                      outputCol="_counts")
        weighted = ElementwiseProduct(scalingVec=Vectors.dense(self.idf), inputCol="_counts",
                                      outputCol="_weighted")
        norm = Normalizer(p=2.0, inputCol="_weighted", outputCol=output)
        return norm.transform(weighted.transform(counts.transform(docs))) \
            .drop("_counts", "_weighted")


# --- sequences ---------------------------------------------------------------------------

def pad_sequences_of(cleaned: DataFrame, vocab: DataFrame, length: int = 200) -> DataFrame:
    """Token ids (unknown tokens dropped), the last ``length`` kept, padded left with 0.

    The dictionary's size bounds what the hash join sends to all tasks.
    """
    ids = vocab.filter(F.col("id").isNotNull()).select("token", "id")
    tokens = cleaned.select("SCASEID", F.col("clean_en").isNotNull().alias("_any"),
                            F.posexplode_outer(tokens_of(F.col("clean_en"))).alias("_at", "token"))
    known = F.array_sort(F.collect_list(F.when(F.col("id").isNotNull(), F.struct("_at", "id"))))
    j = tokens.join(F.broadcast(ids), "token", "left").groupBy("SCASEID").agg(F.first("_any").alias("_any"), known.alias("_k"))
    j = j.select("SCASEID", F.when(F.col("_any"), F.col("_k.id")).alias("_m"))
    n = F.size("_m")
    kept = F.when(n > length, F.slice("_m", -length, length)).otherwise(F.col("_m"))
    kept_n = F.least(n, F.lit(length))
    pad = F.array_repeat(F.lit(0), F.lit(length) - kept_n)
    return j.select("SCASEID", F.concat(pad, kept).cast("array<int>").alias("ids"),
                    kept_n.cast("int").alias("length"))


def pad_sequences(spark: SparkSession, root: str) -> DataFrame:
    cleaned = clean_text(spark, root)
    return pad_sequences_of(cleaned, vocabulary_of(cleaned))


# --- keyword reading and class keywords --------------------------------------------------

def keyword_code(text: Column, keywords=WEATHER_KEYWORDS) -> Column:
    """Code of the keyword starting earliest in ``text`` (smaller code on ties), else null."""
    low = F.lower(text)
    hits = F.array(*[F.struct(F.instr(low, F.lit(k)).alias("pos"), F.lit(code).alias("code"))
                     for k, code in keywords])
    found = F.filter(hits, lambda h: h["pos"] > 0)
    return F.when(F.size(found) > 0, F.array_min(found)["code"]).cast("int")


def weather_from_text_of(curated: DataFrame) -> DataFrame:
    text_code = keyword_code(F.col("text_en"))
    coded = F.try_element_at(F.col("weather_codes"), F.lit(1))
    return curated.select("SCASEID", text_code.alias("text_code"), coded.alias("coded")) \
        .withColumn("agree", F.col("text_code") == F.col("coded"))


def weather_from_text(spark: SparkSession, root: str) -> DataFrame:
    return weather_from_text_of(curated_reports(spark, root))


def topic_terms_of(curated: DataFrame, k: int = 10) -> DataFrame:
    """Class-based TF-IDF: tf * ln(1 + A / f) per class, top ``k`` tokens per class."""
    kept = remove_stopwords_of(clean_text_of(curated)).join(
        curated.select("SCASEID", F.col("INJSEVA").alias("class")), "SCASEID")
    tf = kept.select("class", F.explode("tokens").alias("token")) \
        .groupBy("class", "token").agg(F.count(F.lit(1)).alias("tf"))
    f = tf.groupBy("token").agg(F.sum("tf").alias("f"))
    a = tf.agg((F.sum("tf") / F.count_distinct(F.coalesce(F.col("class"), F.lit(-1))))
               .alias("A"))
    scored = tf.join(f, "token").crossJoin(F.broadcast(a)) \
        .withColumn("weight", F.col("tf") * F.ln(1 + F.col("A") / F.col("f")))
    w = Window.partitionBy("class").orderBy(F.desc("weight"), F.asc("token"))
    return scored.withColumn("rank", F.row_number().over(w).cast("int")) \
        .filter(F.col("rank") <= k).select("class", "rank", "token", "weight")


def topic_terms(spark: SparkSession, root: str) -> DataFrame:
    return topic_terms_of(curated_reports(spark, root))


def cluster_label_map_of(clusters: DataFrame, labels: DataFrame) -> DataFrame:
    """Each cluster's most frequent label (smallest on ties), applied to every row.

    ``clusters`` has (SCASEID, cluster); ``labels`` has (SCASEID, label).
    The mapping has one row per cluster and is broadcast back.
    """
    j = clusters.join(labels, "SCASEID")
    counts = j.filter(F.col("label").isNotNull()).groupBy("cluster", "label") \
        .agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("cluster").agg(
        F.max(F.struct(F.col("n"), (-F.col("label")).alias("neg"))).alias("_b"))
    mapping = best.select(F.col("cluster").alias("_c"), (-F.col("_b.neg")).cast("int").alias("mapped"))
    out = clusters.join(F.broadcast(mapping), clusters["cluster"].eqNullSafe(mapping["_c"]), "left")
    return out.select("SCASEID", "cluster", "mapped")


def cluster_label_map(spark: SparkSession, root: str) -> DataFrame:
    curated = curated_reports(spark, root)
    clusters = weather_from_text_of(curated).select("SCASEID", F.col("text_code").alias("cluster"))
    return cluster_label_map_of(clusters, curated.select("SCASEID", F.col("INJSEVA").alias("label")))


# --- severity classifier -----------------------------------------------------------------

LANGUAGES = {"en": "clean_en", "ge": "clean_ge"}


def severity_labels(curated: DataFrame, seed: int = 0, test_share: float = 0.2) -> DataFrame:
    """Cases with a known severity: label = severe (INJSEVA >= 3) and a seeded split."""
    return curated.filter(F.col("INJSEVA").isNotNull()).select(
        "SCASEID", (F.col("INJSEVA") >= 3).cast("double").alias("label"),
        F.when(hash_unit(seed, "SCASEID") < test_share, "test").otherwise("train").alias("split"))


#: Ridge penalty of the severity classifier; TF-IDF vectors have length one.
PENALTY = 0.01


def fit_classifier(train: DataFrame, penalty: float = PENALTY):
    """Ridge logistic model of severity on the TF-IDF features of all training cases."""
    return LogisticRegression(featuresCol="features", labelCol="label", regParam=penalty,
                              elasticNetParam=0.0, standardization=False, maxIter=100,
                              tol=1e-6).fit(train)


def fit_language_model(cleaned: DataFrame, labels: DataFrame, column: str):
    """TF-IDF dictionary and classifier of one language, fitted on training cases."""
    docs = term_docs(cleaned, column).join(labels, "SCASEID")
    featurizer = TfidfFeaturizer(term_dictionary(docs))
    rows = featurizer.transform(docs).persist()
    model = fit_classifier(rows.filter(F.col("split") == "train"))
    return featurizer, model, rows


def scored_probability(model, rows: DataFrame) -> DataFrame:
    out = model.transform(rows)
    return out.withColumn("p", vector_to_array("probability")[1])


def text_classifier_of(cleaned: DataFrame, labels: DataFrame) -> DataFrame:
    out = None
    for language, column in LANGUAGES.items():
        _, model, rows = fit_language_model(cleaned, labels, column)
        scored = scored_probability(model, rows).select(
            "SCASEID", F.lit(language).alias("language"), "split", "p")
        out = scored if out is None else out.unionByName(scored)
    return out


def text_classifier(spark: SparkSession, root: str) -> DataFrame:
    curated = curated_reports(spark, root)
    return text_classifier_of(clean_text_of(curated), severity_labels(curated))


def classification_report_of(scored: DataFrame) -> DataFrame:
    """Per language and class: precision, recall and F1, beside the language's overall scores.

    ``scored`` holds ``language``, the true ``label`` (0 or 1) and ``p``, the
    probability of class 1.  A ratio without cases is 0.
    """
    def share(part, whole):
        return F.when(whole > 0, part / whole).otherwise(0.0)

    hit = (F.col("p") > 0.5).cast("int")
    own = F.when(F.col("label") == 1, F.col("p")).otherwise(1 - F.col("p"))
    sums = scored.groupBy("language").agg(
        F.avg((hit == F.col("label")).cast("double")).alias("accuracy"), F.avg(-F.ln(own)).alias("log_loss"),
        F.avg(2 * (1 - own) ** 2).alias("brier"),
        F.array(*[F.struct(F.lit(k).alias("class"), F.count_if(F.col("label") == k).alias("support"),
                           F.count_if(hit == k).alias("predicted"),
                           F.count_if((hit == k) & (F.col("label") == k)).alias("correct"))
                  for k in (0, 1)]).alias("classes"))
    precision = share(F.col("correct"), F.col("predicted"))
    recall = share(F.col("correct"), F.col("support"))
    return sums.select("*", F.inline("classes")).select(
        "language", "class", "support", "predicted", precision.alias("precision"), recall.alias("recall"),
        share(2 * precision * recall, precision + recall).alias("f1"), "accuracy", "log_loss", "brier")


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """How well the severity classifier does on held-out narratives, by language and class."""
    curated = curated_reports(spark, root)
    labels = severity_labels(curated)
    scored = text_classifier_of(clean_text_of(curated), labels).filter(F.col("split") == "test")
    return classification_report_of(scored.join(labels.select("SCASEID", "label"), "SCASEID"))


def test_auc(scored: DataFrame) -> DataFrame:
    """Per language: training and test case counts and the test AUC with ties half."""
    counts = scored.groupBy("language").agg(
        F.sum((F.col("split") == "train").cast("long")).alias("n_train"),
        F.sum((F.col("split") == "test").cast("long")).alias("n_test"))
    test = scored.filter(F.col("split") == "test").select(
        F.col("language").alias("model"), F.col("label").alias("y"), F.col("p").alias("pred_freq"))
    auc = _auc_terms(score_counts(test)).select(
        F.col("model").alias("language"),
        F.when((F.col("P") > 0) & (F.col("N") > 0),
               F.col("_auc_num") / (F.col("P") * F.col("N"))).alias("auc"))
    return counts.join(auc, "language", "left")


def chunk_count(n: Column, size: int, stride: int) -> Column:
    return F.when(n <= size, F.lit(1)).otherwise(
        F.lit(1) + F.ceil((n - F.lit(size)) / F.lit(stride))).cast("int")


def chunked_prediction_of(cleaned: DataFrame, featurizer: TfidfFeaturizer, model,
                          size: int = 200, stride: int = 150) -> DataFrame:
    """Score every window of ``size`` tokens (step ``stride``, the last ending at the end)."""
    toks = cleaned.select("SCASEID", tokens_of(F.col("clean_en")).alias("_t"))
    n = F.size("_t")
    chunks = toks.withColumn("chunks", chunk_count(n, size, stride)) \
        .select("SCASEID", "chunks", "_t",
                F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("_k"))
    start = F.greatest(F.least(F.col("_k") * stride, F.size("_t") - size), F.lit(0))
    piece = F.slice("_t", start + 1, F.lit(size))
    docs = chunks.select("SCASEID", "chunks",
                         unigrams_and_bigrams(drop_stopwords(piece)).alias("terms"))
    scored = scored_probability(model, featurizer.transform(docs)).select("SCASEID", "chunks", "p")
    return scored.groupBy("SCASEID").agg(F.first("chunks").alias("chunks"),
                                         F.max("p").alias("p_max"))


def chunked_prediction(spark: SparkSession, root: str) -> DataFrame:
    curated = curated_reports(spark, root)
    cleaned = clean_text_of(curated)
    featurizer, model, _ = fit_language_model(cleaned, severity_labels(curated), "clean_en")
    return chunked_prediction_of(cleaned, featurizer, model)


def crash_text_job(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Curate, clean, vectorise, classify and score, writing each table under ``out_dir``."""
    raw = read_table(spark, root, "accident_reports")
    repeated_cases(raw).write.mode("overwrite").parquet(f"{out_dir}/repeated_cases")
    curate_accident_reports_of(raw).write.mode("overwrite").parquet(f"{out_dir}/reports")
    curated = spark.read.parquet(f"{out_dir}/reports")
    clean_text_of(curated).write.mode("overwrite").parquet(f"{out_dir}/clean_text")
    cleaned = spark.read.parquet(f"{out_dir}/clean_text")
    tfidf_of(cleaned).write.mode("overwrite").parquet(f"{out_dir}/term_weights")
    labels = severity_labels(curated)
    text_classifier_of(cleaned, labels).write.mode("overwrite").parquet(f"{out_dir}/scores")
    scores = spark.read.parquet(f"{out_dir}/scores").join(labels.select("SCASEID", "label"),
                                                          "SCASEID")
    return test_auc(scores)


def crash_text_run(spark: SparkSession, root: str) -> DataFrame:
    from riskframe.session import run_folder
    return crash_text_job(spark, root, run_folder(spark, "crash-text"))


# --- reference SQL -----------------------------------------------------------------------

CURATED_REPORTS_SQL = """
curated AS (
  SELECT SCASEID,
         trim(regexp_replace(regexp_replace(SUMMARY_EN, '<[^>]*>', '', 'g'), '\\s+', ' ', 'g')) AS text_en,
         trim(regexp_replace(regexp_replace(SUMMARY_GE, '<[^>]*>', '', 'g'), '\\s+', ' ', 'g')) AS text_ge,
         CAST(nullif(NUMTOTV, 9999) AS INTEGER) AS NUMTOTV,
         CAST(nullif(INJSEVA, 9999) AS INTEGER) AS INJSEVA,
         CAST(nullif(INJSEVB, 9999) AS INTEGER) AS INJSEVB,
         CAST(list_sort(list_distinct(list_filter(
             [WEATHER1, WEATHER2, WEATHER3, WEATHER4, WEATHER5, WEATHER6, WEATHER7, WEATHER8],
             lambda x: x IS NOT NULL AND x <> 0 AND x <> 9999))) AS INTEGER[]) AS weather_codes
  FROM (SELECT DISTINCT * FROM accident_reports)
)
"""

CURATE_ACCIDENT_REPORTS_SQL = "WITH " + CURATED_REPORTS_SQL + "SELECT * FROM curated"

CLAIM_CROSSTAB_SQL = "WITH " + CURATED_REPORTS_SQL + """,
cells AS (SELECT least(NUMTOTV, 4) AS numtotv, INJSEVA AS injsev FROM curated),
cube AS (
  SELECT numtotv, injsev, grouping(injsev) = 1 AS is_row_total,
         grouping(numtotv) = 1 AS is_col_total, CAST(count(*) AS BIGINT) AS n
  FROM cells GROUP BY CUBE (numtotv, injsev)
),
rowt AS (SELECT numtotv, n AS row_n FROM cube WHERE is_row_total AND NOT is_col_total),
grand AS (SELECT n AS g FROM cube WHERE is_row_total AND is_col_total)
SELECT c.numtotv, c.injsev, c.is_row_total, c.is_col_total, c.n,
       CASE WHEN c.is_row_total THEN 1.0
            WHEN c.is_col_total THEN c.n / grand.g
            ELSE c.n / r.row_n END AS share
FROM cube c CROSS JOIN grand
LEFT JOIN rowt r ON c.numtotv IS NOT DISTINCT FROM r.numtotv AND NOT c.is_col_total
"""

WEATHER_HITS_SQL = """,
hits AS (
  SELECT SCASEID, k.code, strpos(lower(text_en), k.kw) AS pos
  FROM curated, (VALUES ('clear', 1), ('rain', 2), ('snow', 3), ('fog', 4), ('sleet', 2),
                        ('cloudy', 1)) k(kw, code)
),
best AS (
  SELECT SCASEID, CAST(arg_min(code, pos * 10 + code) AS INTEGER) AS text_code
  FROM hits WHERE pos > 0 GROUP BY SCASEID
)
"""

WEATHER_FROM_TEXT_SQL = "WITH " + CURATED_REPORTS_SQL + WEATHER_HITS_SQL + """
SELECT c.SCASEID, b.text_code, c.weather_codes[1] AS coded,
       b.text_code = c.weather_codes[1] AS agree
FROM curated c LEFT JOIN best b USING (SCASEID)
"""

CLUSTER_LABEL_MAP_SQL = "WITH " + CURATED_REPORTS_SQL + WEATHER_HITS_SQL + """,
cl AS (SELECT c.SCASEID, b.text_code AS cluster, c.INJSEVA AS label
       FROM curated c LEFT JOIN best b USING (SCASEID)),
cnt AS (SELECT cluster, label, count(*) AS n FROM cl WHERE label IS NOT NULL GROUP BY ALL),
m AS (SELECT cluster, label AS mapped FROM (
        SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY n DESC, label) AS rn FROM cnt)
      WHERE rn = 1)
SELECT cl.SCASEID, cl.cluster, CAST(m.mapped AS INTEGER) AS mapped
FROM cl LEFT JOIN m ON cl.cluster IS NOT DISTINCT FROM m.cluster
"""

CLEANED_SQL = CURATED_REPORTS_SQL + """,
untagged AS (
  SELECT SCASEID, regexp_replace(text_en, '<[^>]*>', '', 'g') AS u_en,
         regexp_replace(text_ge, '<[^>]*>', '', 'g') AS u_ge FROM curated
),
cleaned AS (
  SELECT SCASEID,
    CASE WHEN u_en IS NOT NULL THEN array_to_string(list_filter(list_concat(
      [trim(regexp_replace(lower(u_en), '[^\\p{L}\\p{N}_]+', ' ', 'g'))],
      list_transform(regexp_extract_all(u_en, '[:;=]-?[)(DP]'), lambda e: replace(e, '-', ''))),
      lambda x: x <> ''), ' ') END AS clean_en,
    CASE WHEN u_ge IS NOT NULL THEN array_to_string(list_filter(list_concat(
      [trim(regexp_replace(lower(u_ge), '[^\\p{L}\\p{N}_]+', ' ', 'g'))],
      list_transform(regexp_extract_all(u_ge, '[:;=]-?[)(DP]'), lambda e: replace(e, '-', ''))),
      lambda x: x <> ''), ' ') END AS clean_ge
  FROM untagged
)
"""

CLEAN_TEXT_SQL = "WITH " + CLEANED_SQL + "SELECT * FROM cleaned"

STOP_SQL = CLEANED_SQL + """,
toks AS (SELECT SCASEID, list_filter(string_split(clean_en, ' '), lambda t: t <> '') AS all_t
         FROM cleaned WHERE clean_en IS NOT NULL),
stop AS (
  SELECT SCASEID, list_filter(all_t, lambda t: NOT list_contains(
    ['a', 'an', 'the', 'and', 'or', 'of', 'to', 'in', 'on', 'at', 'was', 'were', 'is',
     'by', 'with', 'for', 'from', 'that', 'it', 'its', 'as', 'be'], t)) AS tokens, all_t
  FROM toks
)
"""

REMOVE_STOPWORDS_SQL = "WITH " + STOP_SQL + """
SELECT SCASEID, tokens, CAST(len(all_t) - len(tokens) AS INTEGER) AS removed FROM stop
"""

VOCAB_SQL = CLEANED_SQL + """,
vt AS (SELECT SCASEID, unnest(list_filter(string_split(clean_en, ' '), lambda t: t <> '')) AS token
       FROM cleaned),
vcounts AS (SELECT token, CAST(count(*) AS BIGINT) AS count,
                   CAST(count(DISTINCT SCASEID) AS BIGINT) AS docs FROM vt GROUP BY token),
vocab AS (
  SELECT token, count, docs,
         CAST(CASE WHEN rn <= 10000 THEN rn END AS INTEGER) AS id
  FROM (SELECT *, row_number() OVER (ORDER BY count DESC, token) AS rn FROM vcounts)
)
"""

VOCABULARY_SQL = "WITH " + VOCAB_SQL + "SELECT * FROM vocab"

PAD_SEQUENCES_SQL = "WITH " + VOCAB_SQL + """,
pos AS (
  SELECT SCASEID, generate_subscripts(t, 1) AS i, unnest(t) AS token
  FROM (SELECT SCASEID, list_filter(string_split(clean_en, ' '), lambda x: x <> '') AS t
        FROM cleaned)
),
mapped AS (
  SELECT p.SCASEID, list(v.id ORDER BY p.i) AS m
  FROM pos p JOIN vocab v USING (token) WHERE v.id IS NOT NULL GROUP BY p.SCASEID
),
kept AS (
  SELECT c.SCASEID, coalesce(list_slice(m.m, greatest(len(m.m) - 199, 1), len(m.m)),
                             []::INTEGER[]) AS k
  FROM cleaned c LEFT JOIN mapped m USING (SCASEID)
)
SELECT SCASEID, CAST(list_concat(list_transform(range(200 - len(k)), lambda x: 0), k) AS INTEGER[])
         AS ids, CAST(len(k) AS INTEGER) AS length
FROM kept
"""

TFIDF_SQL = "WITH " + STOP_SQL + """,
docs AS (
  SELECT SCASEID, list_concat(tokens, list_transform(range(1, len(tokens)),
                                                     lambda i: tokens[i] || ' ' || tokens[i + 1])) AS terms
  FROM stop
),
tf AS (SELECT SCASEID, term, count(*) AS tf
       FROM (SELECT SCASEID, unnest(terms) AS term FROM docs) GROUP BY ALL),
n AS (SELECT count(*) AS n FROM docs),
stats AS (SELECT term, count(*) AS df, sum(tf) AS total FROM tf GROUP BY term),
kept AS (SELECT term, ln((1 + n) / (1 + df)) + 1 AS idf FROM stats, n
         WHERE df <= 0.9 * n ORDER BY total DESC, term LIMIT 20000),
w AS (SELECT SCASEID, term, tf * idf AS w FROM tf JOIN kept USING (term))
SELECT SCASEID, term, w / sqrt(sum(w * w) OVER (PARTITION BY SCASEID)) AS weight FROM w
"""

TOPIC_TERMS_SQL = "WITH " + STOP_SQL + """,
kt AS (SELECT c.INJSEVA AS class, unnest(s.tokens) AS token
       FROM stop s JOIN curated c USING (SCASEID)),
tf AS (SELECT class, token, count(*) AS tf FROM kt GROUP BY ALL),
f AS (SELECT token, sum(tf) AS f FROM tf GROUP BY token),
a AS (SELECT sum(tf) / count(DISTINCT coalesce(class, -1)) AS a FROM tf),
sc AS (SELECT class, token, tf * ln(1 + a / f) AS weight FROM tf JOIN f USING (token), a),
r AS (SELECT class, CAST(row_number() OVER (PARTITION BY class ORDER BY weight DESC, token)
                         AS INTEGER) AS rank, token, weight FROM sc)
SELECT class, rank, token, weight FROM r WHERE rank <= 10
"""

TEXT_STATISTICS_SQL = "WITH " + CURATED_REPORTS_SQL + """,
words AS (
  SELECT SCASEID, text_en, list_filter(string_split(text_en, ' '), lambda w: w <> '') AS ws
  FROM curated
)
SELECT SCASEID, CAST(len(ws) AS INTEGER) AS words, CAST(length(text_en) AS INTEGER) AS chars,
       CASE WHEN len(ws) > 0 THEN list_sum(list_transform(ws, lambda w: length(w))) / len(ws) END
         AS mean_word_len,
       CAST(len(list_filter(ws, lambda w: list_contains(
         ['a', 'an', 'the', 'and', 'or', 'of', 'to', 'in', 'on', 'at', 'was', 'were', 'is',
          'by', 'with', 'for', 'from', 'that', 'it', 'its', 'as', 'be'], lower(w)))) AS INTEGER)
         AS stopwords
FROM words
"""


# --- topic clusters ----------------------------------------------------------------------

def topic_clusters_of(cleaned: DataFrame, k: int = 8, outlier_share: float = 0.05,
                      min_size: int = 5, seed: int = 0) -> DataFrame:
    """Cluster narratives into topics; far-from-centre cases and tiny topics become -1.

    TF-IDF vectors (unit length, so squared distance is ``2 - 2 cos``) are
    clustered by MLlib's bisecting k-means.  A case is an outlier when its
    distance to its centre is above the ``1 - outlier_share`` quantile of all
    such distances, or when its topic has fewer than ``min_size`` cases.
    """
    from pyspark.ml.clustering import BisectingKMeans
    docs = term_docs(cleaned)
    featurizer = TfidfFeaturizer(term_dictionary(docs))
    vecs = featurizer.transform(docs).persist()
    model = BisectingKMeans(k=k, seed=seed, featuresCol="features",
                            predictionCol="topic").fit(vecs)
    centres = model.clusterCenters()
    spark = cleaned.sparkSession
    cdf = spark.createDataFrame([(i, [float(v) for v in c]) for i, c in enumerate(centres)],
                                "topic int, centre array<double>")
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(vecs).select("SCASEID", F.col("topic").cast("int").alias("topic"),
                                          vector_to_array("features").alias("_x"))
    j = scored.join(F.broadcast(cdf), "topic")
    dist = F.sqrt(F.aggregate(F.zip_with("_x", "centre", lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, v: acc + v))
    j = j.select("SCASEID", "topic", dist.alias("distance"))
    cut = j.approxQuantile("distance", [1.0 - outlier_share], 1e-4)[0]
    sizes = j.groupBy("topic").agg(F.count(F.lit(1)).alias("_size"))
    out = j.join(F.broadcast(sizes), "topic")
    topic = F.when((F.col("distance") > F.lit(cut)) | (F.col("_size") < min_size), F.lit(-1)) \
        .otherwise(F.col("topic"))
    return out.select("SCASEID", topic.alias("topic"), "distance")


def topic_clusters(spark: SparkSession, root: str) -> DataFrame:
    return topic_clusters_of(clean_text(spark, root))
