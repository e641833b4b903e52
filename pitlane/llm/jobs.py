"""Complete jobs of the corpus operators: each takes a session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm import benchmark_overlap, hard_negatives as negatives, language, packing, repeated_spans, simhash, token_files, token_totals, url_rules, vector_links, vector_search, word_bpe
from pitlane.llm import word_runs as runs
from pitlane.llm.tables import fresh_dir, table, tokenizer_file

BYTE_BPE, WORD_BPE = "byte_bpe_50k.json", "word_bpe_49k.json"


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints of three-word shingles that differ in two bits or fewer."""
    return simhash.simhash_groups(table(spark, folder, "documents"), shingle_words=3, bits=2)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2048 tokens."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), tokenizer_file(BYTE_BPE), capacity=2048)
    return packing.pack(pieces, capacity=2048)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' token ids in coded files and reports each document as read back from them."""
    path = fresh_dir(spark, "token-files")
    token_files.write_tokens(table(spark, folder, "documents"), path, tokenizer_file(BYTE_BPE), end_id=2)
    return token_files.read_tokens(spark, path)


def corpus_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals by source, language and tokenizer version.

    A first batch commits estimates from the documents' lengths, which are there at
    once; a second one replaces them by exact counts, as signed differences.
    """
    path = fresh_dir(spark, "token-totals")
    docs = table(spark, folder, "documents").withColumn("tokenizer", F.lit(BYTE_BPE.removesuffix(".json")))
    estimates = docs.select(*token_totals.GROUP, F.coalesce(F.expr("n_chars div 3"), F.lit(0)).alias("n_tokens"))
    token_totals.commit(token_totals.changes(None, estimates), path, "estimates")
    exact = docs.select(*token_totals.GROUP, token_totals.token_count("text", tokenizer_file(BYTE_BPE)).alias("n_tokens"))
    token_totals.commit(token_totals.changes(estimates, exact), path, "counts")
    return token_totals.totals(spark, path)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language from its text; a third of the documents is held out of training."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.train(docs.where(~held_out))
    found = language.with_language(docs.select("doc_id", "text"), "found", model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def page_verdicts(spark: SparkSession, folder: str, rules: DataFrame | None = None) -> DataFrame:
    """Every page's host, path and verdict under a table of address rules, or else under the default ones."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    chosen = url_rules.DEFAULT_RULES if rules is None else url_rules.rules_of(rules)
    return url_rules.judge(pages, "judged", chosen).select("page_id", "judged.*")


def word_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = word_bpe.encoded(table(spark, folder, "documents").select("doc_id", "text"), "coded", tokenizer_file(WORD_BPE))
    return docs.select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def repeated_text_cut(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the 50-byte strings that an earlier document has."""
    docs = repeated_spans.with_repeats_cut(table(spark, folder, "documents").select("doc_id", "text"), "cut", size=50)
    kept = F.sha2(F.coalesce("cut.kept", F.lit(b"")), 256)
    return docs.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", kept.alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = table(spark, folder, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's number of near duplicates and its group of them, at a cosine of 0.95 or more."""
    return vector_links.linked_vectors(table(spark, folder, "embeddings"), least_cosine=0.95)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark too, in stretches of ten words or more."""
    docs, items = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark")
    found = benchmark_overlap.with_overlaps(docs, items, "found", window=10)
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    names = F.array_join(F.array_sort(F.transform("found.items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "found.n_words", hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def word_runs(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs: their number, the longest one, and digests of all runs and of the text without the repeats."""
    found = runs.with_runs(docs, "found", least_length=12).select("doc_id", "found.*")
    # The longest first, then the earliest, then the shortest period.
    order = F.transform("runs", lambda r: F.struct((-r["length"]).alias("rest"), r["start"].alias("start"), r["period"].alias("period")))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.array_min(order).alias("top"),
                         F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length = -F.col("top.rest")
    return found.select("doc_id", "n_runs", "top.start", length.alias("length"), "top.period",
                        F.expr("-1000 * top.rest div top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Five positives of every hundredth vector, and for each the five hardest vectors of other labels; for whole-numbered vectors."""
    found = negatives.mine(vectors, vectors.where("vec_id % 100 = 0"), positives=5, negatives=5, least_percent=80)
    return found.withColumns({c: F.col(c).cast("long") for c in ("positive_score", "negative_score")})
