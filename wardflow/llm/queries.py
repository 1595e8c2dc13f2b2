"""Predefined jobs that run each operator with production settings on the tables in a folder.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding) as ``<name>.parquet``. The SQL constants are independent DuckDB reference
implementations of some of the jobs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    crc32,
    length,
    lit,
    sha1,
    sha2,
)

from wardflow.llm import (
    archiving,
    clustering,
    decontamination,
    exact_dedup,
    extraction,
    filter_audit,
    licenses,
    minhash,
    near_dedup,
    packing,
    quality,
    sharding,
    toxicity,
)
from wardflow.llm.corpus import deduplicate_by_id, read_table, select_texts
from wardflow.llm.linear import LinearClassifier
from wardflow.operators.joins import skew_join
from wardflow.sources.scratch import scratch_path

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

EXACT_DUPLICATES_SQL = r"""
WITH bare AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
  FROM documents
), grouped AS (
  SELECT doc_id, content, count(*) OVER (PARTITION BY content) AS group_size,
         first_value(doc_id) OVER (PARTITION BY content ORDER BY chars DESC, doc_id) AS keep_id
  FROM bare
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM grouped
"""

ARCHIVED_PAGES_SQL = """
WITH grouped AS (
  SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
         CASE WHEN strlen(payload) >= 1000
              THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
  FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM grouped
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
  SELECT doc_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents
), placed AS (
  SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
  FROM worded
), shingles AS (
  SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER along, lead(word, 2) OVER along,
                                    lead(word, 3) OVER along, lead(word, 4) OVER along) AS shingle
  FROM placed
  WINDOW along AS (PARTITION BY doc_id ORDER BY place)
  QUALIFY place <= greatest(n - 4, 1)
), sized AS (
  SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
  SELECT one.doc_id AS a, other.doc_id AS b
  FROM sized one JOIN sized other USING (shingle)
  GROUP BY one.doc_id, other.doc_id, one.size, other.size
  HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents
  UNION
  SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(min(size), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
"""

MINHASH_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
  SELECT doc_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents
), placed AS (
  SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
  FROM worded
), shingles AS (
  SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER along, lead(word, 2) OVER along,
                                    lead(word, 3) OVER along) AS shingle
  FROM placed
  WINDOW along AS (PARTITION BY doc_id ORDER BY place)
  QUALIFY place <= greatest(n - 3, 1)
), sized AS (
  SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
  SELECT one.doc_id AS a, other.doc_id AS b
  FROM sized one JOIN sized other USING (shingle)
  GROUP BY one.doc_id, other.doc_id, one.size, other.size
  HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents
  UNION
  SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(min(size), 0) AS n_shingles, min(other) AS component_id,
       min(other) = doc_id AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
"""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE worded AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), judged AS (
  SELECT part, doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
         doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
         concat(if(len(words) < 50, 'A', ''),
                if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
                if(100 * len(regexp_extract_all(text, '[A-Z]')) > 5 * length(text), 'C', ''),
                if(regexp_matches(text, '[#$%&*|]'), 'D', ''),
                if(doc_id > min(doc_id) OVER (PARTITION BY text), 'E', '')) AS fails
  FROM worded
), kinds AS (
  SELECT part, good, toxic, fails, count(*) AS n FROM judged GROUP BY ALL
), orders(filter_order) AS (
  SELECT ''
  UNION ALL
  SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
  WHERE NOT contains(filter_order, letter)
), walked AS (
  SELECT *, filter_order[step] AS letter, contains(fails, letter) AS failing,
         translate(fails, left(filter_order, step - 1), '') <> fails AS gone
  FROM kinds, orders, range(1, 6) steps(step)
  WHERE length(filter_order) = 5
), counted AS (
  SELECT part, filter_order, step::INT AS step, letter,
         sum(if(NOT gone AND NOT failing, n, 0))::BIGINT AS kept,
         sum(if(NOT gone AND failing, n, 0))::BIGINT AS removed,
         sum(if(gone AND failing, n, 0))::BIGINT AS redundant,
         sum(if(fails = letter, n, 0))::BIGINT AS unique_fails,
         sum(if(NOT gone AND failing AND good, n, 0))::BIGINT AS good_lost,
         sum(if(NOT gone AND failing AND toxic, n, 0))::BIGINT AS toxic_lost
  FROM walked GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
"""

EMBEDDING_CLUSTERS_SQL = """
WITH RECURSIVE components AS (
  SELECT vec_id, generate_subscripts(embedding, 1) AS place,
         floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x
  FROM embeddings
  WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), seeds AS (
  SELECT vec_id, row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1 AS cluster
  FROM components WHERE place = 1
  QUALIFY cluster < 40
), centroids(iteration, cluster, place, y) AS (
  SELECT 0, cluster, place, x FROM seeds JOIN components USING (vec_id)
  UNION ALL (
    WITH distances AS (
      SELECT vec_id, cluster, sum((x - y) * (x - y)) AS distance
      FROM components JOIN centroids USING (place) GROUP BY ALL
    ), nearest AS (
      SELECT vec_id, first(cluster ORDER BY distance, cluster) AS cluster
      FROM distances GROUP BY vec_id
    ), means AS (
      SELECT cluster, place, floor(sum(x) / count(*))::BIGINT AS mean
      FROM nearest JOIN components USING (vec_id) GROUP BY ALL
    )
    SELECT iteration + 1, cluster, place, coalesce(mean, y)
    FROM centroids LEFT JOIN means USING (cluster, place)
    WHERE iteration < 5
  )
), settled AS (
  FROM centroids WHERE iteration = 5
), assigned AS (
  SELECT vec_id, cluster, sum((x - y) * (x - y))::BIGINT AS distance
  FROM components JOIN settled USING (place)
  GROUP BY vec_id, cluster
  QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
), digests AS (
  SELECT cluster, sha256(string_agg(y, ',' ORDER BY place)) AS centroid_sha256
  FROM settled GROUP BY cluster
)
SELECT vec_id, cluster::INT AS cluster, distance,
       sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
       sum(distance) OVER ()::BIGINT AS inertia, centroid_sha256
FROM assigned JOIN digests USING (cluster)
"""


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    texts = extraction.extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels for evaluation."""
    docs = read_table(spark, folder, "documents")
    scores = quality_classifier(docs, folder).score(docs, quality.QUALITY_THRESHOLD)
    return scores.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def quality_classifier(docs: DataFrame, folder: str) -> LinearClassifier:
    """Train a classifier on the folder's quality labels, excluding the holdout set."""
    labels = _read_labels(docs.sparkSession, folder, "quality").where(
        ~_is_quality_holdout()
    )
    return quality.fit_quality(docs, labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = _assign_fold(5) == 0
    classifier = toxicity.fit_toxicity(
        docs, _read_labels(spark, folder, "toxic").where(~held_out)
    )
    scores = classifier.score(docs, toxicity.TOXICITY_THRESHOLD)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def shard_plan(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Assign each document a shard and a slot.

    ``law`` is the balancing strategy: equal bytes per shard. It does not define how documents move
    when a shard is added, so ``grown_shard`` is null.
    """
    plan = sharding.assign_shards(read_table(spark, folder, "documents"), shards)
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return plan.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring whitespace."""
    docs = read_table(spark, folder, "documents")
    digest = sha2(exact_dedup.normalize_text(col("text")), 256).alias("text_sha256")
    digests = select_texts(deduplicate_by_id(docs)).select("doc_id", digest)
    return skew_join(exact_dedup.exact_duplicates(docs), digests, "doc_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def packing_plan(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in packed 4096-token sequences."""
    docs = read_table(spark, folder, "documents")
    path = tokenizer_file or default_tokenizer_file()
    return packing.pack_documents(
        docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT, keep_ids=False
    )


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def archived_pages(
    spark: SparkSession, folder: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages, then read the records back with their payload sizes and digests."""
    archive_dir = archive_dir or scratch_path(spark, "archives")
    archiving.archive_pages(read_table(spark, folder, "pages"), archive_dir)
    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    restored = archiving.restore_pages(spark, archive_dir, payload_columns)
    return restored.select("page_id", *payload_columns, "record_type", "refers_to")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents at 75% Jaccard similarity on five-word shingles."""
    groups = near_dedup.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per license notice, and a row of nulls for each document without one."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def minhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents at 80% Jaccard similarity on four-word shingles."""
    return minhash.minhash_groups(read_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report what the five screening filters (A to E) remove per source in every filter order."""
    screened = filter_audit.apply_screening_filters(
        read_table(spark, folder, "documents"), carry=["source"]
    )
    label_conditions = {"good": col("quality") == 1, "toxic": col("toxic") == 1}
    labels = (
        read_table(spark, folder, "labels")
        .groupBy("doc_id")
        .agg(
            *(
                bool_or(condition).alias(name)
                for name, condition in label_conditions.items()
            )
        )
    )
    audit = filter_audit.audit_filter_orders(
        skew_join(screened, labels, "doc_id", "left"),
        part=col("source"),
        failures=dict(zip("ABCDE", map(col, filter_audit.FILTER_NAMES), strict=True)),
        labels={name: col(name) for name in label_conditions},
    )
    return audit.drop("filter")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each embedding to one of 40 clusters, with a digest identifying the centroid."""
    embeddings = read_table(spark, folder, "embeddings")
    assigned = clustering.cluster_embeddings(
        embeddings, clusters=40, iterations=5, seed=2
    )
    digest = sha2(array_join(col("centroid").cast("array<string>"), ","), 256)
    return assigned.withColumn("centroid_sha256", digest).drop("centroid")


def _read_labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    return read_table(spark, folder, "labels").select(
        "doc_id", col(column).alias("label")
    )


def _is_quality_holdout() -> Column:
    return _assign_fold(4) == 2


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
