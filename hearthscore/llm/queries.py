"""Predefined corpus queries over the Parquet tables in a data directory."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthscore.llm.chat import TURNS_PER_PART, format_chats
from hearthscore.llm.decontamination import find_leaks
from hearthscore.llm.embedding_dedup import find_near_duplicate_vectors
from hearthscore.llm.jaccard_join import jaccard_components
from hearthscore.llm.language_model import score_documents
from hearthscore.llm.line_dedup import remove_repeated_lines
from hearthscore.llm.mixing import plan_mix
from hearthscore.llm.quality_classifier import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from hearthscore.llm.substring_dedup import remove_repeated_passages
from hearthscore.llm.url_filter import TERM_WEIGHTS, UrlRule, classify_urls
from hearthscore.llm.words import WORD_PATTERN
from hearthscore.sources.tables import read_table

MIN_QUALITY = 0.3
MIX_CONFIG = {"weights": (5, 2, 1), "share": 1.5, "max_repeats": 2}
SITE_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

_WORDS_SQL = f"regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}')"
# Requires the tables nodes(id) and links(id, other), with each edge in both directions.
_COMPONENTS_SQL = """
reached(id, other) AS (
    SELECT id, id FROM nodes
    UNION SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

LINE_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS l FROM documents),
lines AS (SELECT doc_id, unnest(l) AS line, unnest(range(len(l))) AS i FROM split),
filled AS (
    SELECT doc_id, i, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS content
    FROM lines WHERE content != ''),
windows AS (
    SELECT doc_id, i, max(i) OVER three AS stop, list(content) OVER three AS run FROM filled
    WINDOW three AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)),
later AS (
    FROM windows WHERE len(run) = 3
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, i) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(i, stop + 1)) AS i, true AS removed FROM later)
SELECT doc_id,
    coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (removed IS NULL),
        if(count(line) > 0, '', NULL)) AS text,
    count(line) AS n_lines, coalesce(list(i ORDER BY i) FILTER (removed), []) AS removed_lines,
    count(removed) AS n_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id, i) GROUP BY doc_id
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line spans from the documents, keeping the first occurrence."""
    deduped_df = remove_repeated_lines(_read_documents(spark, data_dir))
    return deduped_df.withColumn("n_removed", F.size("removed_lines"))


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents, holding out one of five folds."""
    labels = read_table(spark, data_dir, "labels").filter(_fold_id(5) != 0)
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    return train_quality_model(_read_documents(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document and flag those in the held-out fold."""
    return score_quality(
        _read_documents(spark, data_dir), fit_quality_model(spark, data_dir)
    ).select(
        "doc_id",
        (_fold_id(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


JACCARD_JOIN_SQL = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS text
    FROM documents),
nodes AS (SELECT doc_id AS id, {_WORDS_SQL} AS w FROM lowered),
words AS (SELECT id, len(w) AS n, unnest(w) AS word, unnest(range(len(w))) AS i FROM nodes),
shingles AS (
    SELECT DISTINCT id, string_agg(word, ' ') OVER (
        PARTITION BY id ORDER BY i ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM words QUALIFY i = 0 OR i + 4 <= n),
entries AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles),
links AS (
    SELECT a.id, b.id AS other FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),{_COMPONENTS_SQL}
SELECT id AS doc_id, (SELECT count(*) FROM shingles s WHERE s.id = c.id) AS n_shingles, component_id
FROM components c
"""


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard_components(
        _read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


URL_VERDICTS_SQL = rf"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(str(tuple(rule)) for rule in SITE_RULES)}),
terms(term, weight) AS (VALUES {", ".join(map(str, TERM_WEIGHTS.items()))}),
parts AS (
    SELECT page_id, regexp_extract(url, '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(url, '://([^/?#]*)', 1), '{ascii_uppercase}', '{ascii_lowercase}')
            AS host,
        regexp_extract_all(lower(url_decode(url)), '\pL+') AS words
    FROM (SELECT page_id, coalesce(url, '') AS url FROM pages)),
weighed AS (
    SELECT *, (SELECT coalesce(sum(weight), 0)::DOUBLE FROM terms WHERE list_contains(words, term))
        AS term_weight
    FROM parts)
SELECT page_id, p.host, p.path, r.host || r.path AS rule,
    coalesce(r.verdict, if(term_weight >= 1, 'block', 'allow')) AS verdict, term_weight
FROM weighed p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to the terms in its URL."""
    classified_df = classify_urls(read_table(spark, data_dir, "pages"), SITE_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "term_weight"
    )


EMBEDDING_DEDUP_SQL = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    FROM nodes WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x != 0])),
links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.id != b.id AND list_cosine_similarity(a.v, b.v) >= 0.93),{_COMPONENTS_SQL}
SELECT id AS vec_id, (SELECT count(*) FROM links l WHERE l.id = c.id) AS n_links, component_id,
    id = component_id AS kept
FROM components c
"""


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings at cosine similarity >= 0.93; flag one per cluster to keep."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six of seven folds."""
    return score_documents(_read_documents(spark, data_dir), held_out=_fold_id(7) == 2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of 150% of the corpus."""
    plan_df = plan_mix(read_table(spark, data_dir, "documents"), **MIX_CONFIG)
    sampled_words = F.expr("size * copies AS taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with matched items and minimum edit distance."""
    leaks_df = find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return leaks_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        F.col("leaks.item_id").alias("item_ids"),
        F.array_min("leaks.edits").alias("min_edits"),
    )


SUBSTRING_DEDUP_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS w FROM documents),
words AS (SELECT doc_id, len(w) AS n, unnest(w) AS word, unnest(range(len(w))) AS i FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS passage
    FROM words),
starts AS (
    SELECT doc_id, i, word, i + 35 <= n AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
    FROM windows),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY i ROWS 34 PRECEDING) AS removed
    FROM starts)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all copies of duplicate 35-word passages and hash each document's remaining text."""
    deduped_df = remove_repeated_passages(
        _read_documents(spark, data_dir), min_words=35
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


# Assumes turn numbers are unique within a conversation and no text contains a ChatML marker.
CHAT_TRANSCRIPTS_SQL = f"""
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text,
        dense_rank() OVER (
            PARTITION BY conv_id ORDER BY coalesce(turn // {TURNS_PER_PART}, 0)) - 1 AS part
    FROM conversations WHERE conv_id IS NOT NULL),
pieces AS (
    SELECT *, '<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10) AS piece
    FROM turns),
prefixes AS (
    SELECT *, list(piece) OVER (PARTITION BY conv_id ORDER BY turn) AS said,
        count(*) OVER (PARTITION BY conv_id) AS total,
        (sum(length(piece)) OVER (PARTITION BY conv_id, part ORDER BY turn) - 1)::INT AS stop
    FROM pieces),
kept AS (
    SELECT min(conv_id) AS conv_id, len(said) AS n_turns, count(*) AS copies
    FROM prefixes GROUP BY said HAVING max(total) = len(said))
SELECT conv_id, part, n_turns, copies, string_agg(piece, '' ORDER BY turn) AS text,
    coalesce(list(struct_pack("start" := stop - length(text || '<|im_end|>'), "end" := stop)
        ORDER BY turn) FILTER (role = 'assistant'), []) AS loss_spans
FROM prefixes JOIN kept USING (conv_id) GROUP BY conv_id, part, n_turns, copies
"""


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, dropping any that is a prefix of another."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
