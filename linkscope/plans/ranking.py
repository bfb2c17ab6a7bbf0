"""Link-ranking jobs over ``host_links`` and ``hosts``.

``rank_graph`` is the whole chain, writing each stage under one run folder:

    <run>/matrix/            transition matrix (Parquet), reused by every round
    <run>/rounds/round=K/    the vector after round K (K = 0 is the start vector)
    <run>/result/ranks/      rank and url of every id (Parquet)
    <run>/result/labelled/   the same as rank<TAB>url text (unknown / empty for gaps)
    <run>/result/ranked/     the sorted rank<TAB>url text

A run started again in its folder goes on after its last complete stage or round.  If the
links or the out-degree limit have changed since, it starts anew in ``<run>/run-2`` and so on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.functions import text
from linkscope.operators import graph as ops
from linkscope.session import work_dir
from linkscope.sources import tables
from linkscope.sources.stage import completed, fitting_folder, resume, write_once
from linkscope.sources.text import write_ranked_tsv, write_tsv

LIMIT = ops.DEFAULT_MAX_OUT_DEGREE
ROUNDS = ops.DEFAULT_ROUNDS

# Reported ranks keep this many significant digits.  Each round sums products in an
# order that depends on partitioning, so the last bits of a value differ between runs
# and cluster sizes (relative differences around 1e-15); rounding to 12 significant
# digits makes reports reproducible while keeping close ranks in order.
# Stored round vectors (used to resume) keep full precision.
REPORT_DIGITS = 12


def significant(col: str):
    """A double rounded to ``REPORT_DIGITS`` significant digits (NULL stays NULL)."""
    return text.significant(col, REPORT_DIGITS)


def rounded(df: DataFrame, col: str = "value") -> DataFrame:
    """Round a reported rank column to ``REPORT_DIGITS`` significant digits."""
    return df.withColumn(col, significant(col))


def _run_dir(spark: SparkSession, run_dir: str | None, name: str) -> str:
    return (run_dir or work_dir(spark, name)).rstrip("/")


def stored_matrix(edges: DataFrame, run_dir: str, max_out_degree: int = LIMIT) -> DataFrame:
    """Build the transition matrix once and store it; returns it read back."""
    return resume(edges.sparkSession, lambda: ops.transition_matrix(edges, max_out_degree), f"{run_dir}/matrix")


def last_completed_round(spark: SparkSession, rounds_dir: str) -> int | None:
    """Highest K with a completely written ``round=K`` folder (its _SUCCESS marker)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(rounds_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    best = None
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if not name.startswith("round="):
            continue
        try:
            k = int(name[len("round="):])
        except ValueError:
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            best = k if best is None else max(best, k)
    return best


def read_round(spark: SparkSession, rounds_dir: str, k: int) -> DataFrame:
    return spark.read.schema("id BIGINT, value DOUBLE").parquet(ops.round_path(rounds_dir, k))


def iterate(matrix: DataFrame, run_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Power iteration with every round stored; resumes after the last stored round."""
    spark = matrix.sparkSession
    rounds_dir = f"{run_dir}/rounds"
    last = last_completed_round(spark, rounds_dir)
    if last is None:
        x0 = ops.initial_vector(matrix)
        x0.write.mode("overwrite").parquet(ops.round_path(rounds_dir, 0))
        last = 0
    start = min(last, rounds)
    x = read_round(spark, rounds_dir, start)
    if start >= rounds:
        return x
    return ops.power_iteration(matrix, x, rounds, rounds_dir, start_round=start)


def rank_graph(edges: DataFrame, hosts: DataFrame, run_dir: str, rounds: int = ROUNDS,
               max_out_degree: int = LIMIT) -> DataFrame:
    """The whole ranking chain; returns (rank, url) sorted by rank, then url."""
    spark = edges.sparkSession
    run_dir, vector = ranked_ids(edges, run_dir, rounds, max_out_degree)
    result_dir = fitting_folder(spark, f"{run_dir}/result", [hosts], rounds=rounds)
    labelled = resume(spark, lambda: ops.label_ranks(rounded(vector), ops.dedupe_labels(hosts)), f"{result_dir}/ranks")
    result = ops.sort_ranks(ops.drop_unranked(labelled))
    write_once(write_ranked_tsv, labelled, f"{result_dir}/labelled")
    write_once(write_ranked_tsv, result, f"{result_dir}/ranked")
    return result


def ranked_ids(edges: DataFrame, run_dir: str, rounds: int = ROUNDS, max_out_degree: int = LIMIT) -> tuple[str, DataFrame]:
    """The folder of the run that fits these links, and its vector after ``rounds`` rounds."""
    run_dir = fitting_folder(edges.sparkSession, run_dir, [edges], max_out_degree=max_out_degree)
    return run_dir, iterate(stored_matrix(edges, run_dir, max_out_degree), run_dir, rounds)


def final_vector(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS,
                 max_out_degree: int = LIMIT, run_dir: str | None = None) -> DataFrame:
    """Reported values after ``rounds`` rounds over ``host_links``: id, value."""
    run_dir = _run_dir(spark, run_dir, "power_iteration")
    return rounded(ranked_ids(tables.host_links(spark, tables_dir), run_dir, rounds, max_out_degree)[1])


def resume_power_iteration(spark: SparkSession, run_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Finish a stopped ranking run: continue after its last completely written round
    with its stored matrix and return the reported values after ``rounds`` rounds."""
    run_dir = run_dir.rstrip("/")
    matrix = spark.read.schema("dst BIGINT, src BIGINT, weight DOUBLE").parquet(
        completed(spark, f"{run_dir}/matrix")[0])
    return rounded(iterate(matrix, run_dir, rounds))


def sorted_ranks_from_text(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Read labelled rank text, drop rows without a rank or label, sort ascending and
    write the sorted rank<TAB>url text to ``<out_dir>/sorted``."""
    from linkscope.sources.text import keep_and_quarantine, read_ranked

    ranked = keep_and_quarantine(read_ranked(spark, path), ["rank", "url"], f"{out_dir}/quarantine")
    result = ops.sort_ranks(ops.drop_unranked(ranked))
    write_ranked_tsv(result, f"{out_dir}/sorted")
    return result


# ---- registered jobs -------------------------------------------------------------

def out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per source host: src, out_degree."""
    return ops.out_degree(tables.host_links(spark, tables_dir))


def in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct sources per linked host: dst, in_degree, sources."""
    return ops.in_degree(tables.host_links(spark, tables_dir))


def prune_hubs(spark: SparkSession, tables_dir: str, max_out_degree: int = LIMIT) -> DataFrame:
    """Links of sources with at most ``max_out_degree`` links: src, dst."""
    return ops.prune_hubs(tables.host_links(spark, tables_dir), max_out_degree)


def transition_matrix(spark: SparkSession, tables_dir: str, max_out_degree: int = LIMIT,
                      run_dir: str | None = None) -> DataFrame:
    """Transition matrix (dst, src, weight), also written as tab-separated text."""
    edges = tables.host_links(spark, tables_dir)
    run_dir = fitting_folder(spark, _run_dir(spark, run_dir, "transition_matrix"), [edges], max_out_degree=max_out_degree)
    matrix = stored_matrix(edges, run_dir, max_out_degree)
    write_once(write_tsv, matrix, f"{run_dir}/matrix_text")
    return matrix


def initial_vector(spark: SparkSession, tables_dir: str, max_out_degree: int = LIMIT,
                   run_dir: str | None = None) -> DataFrame:
    """Start vector (id, 1.0 per matrix destination), also written as text."""
    edges = tables.host_links(spark, tables_dir)
    run_dir = fitting_folder(spark, _run_dir(spark, run_dir, "initial_vector"), [edges], max_out_degree=max_out_degree)
    vector = resume(spark, lambda: ops.initial_vector(ops.transition_matrix(edges, max_out_degree)), f"{run_dir}/vector")
    write_once(write_tsv, vector, f"{run_dir}/vector_text")
    return vector


def partial_products(spark: SparkSession, tables_dir: str, max_out_degree: int = LIMIT) -> DataFrame:
    """One product per matrix row for the start vector: id, value."""
    matrix = ops.transition_matrix(tables.host_links(spark, tables_dir), max_out_degree)
    return ops.partial_products(matrix, ops.initial_vector(matrix))


def row_sum(spark: SparkSession, tables_dir: str, max_out_degree: int = LIMIT) -> DataFrame:
    """Row sums of the start vector's products (one round): id, value."""
    matrix = ops.transition_matrix(tables.host_links(spark, tables_dir), max_out_degree)
    return rounded(ops.row_sum(ops.partial_products(matrix, ops.initial_vector(matrix))))


def power_iteration(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS,
                    max_out_degree: int = LIMIT, run_dir: str | None = None) -> DataFrame:
    """Values after ``rounds`` undamped rounds (id, value); the final one also as text."""
    run_dir = _run_dir(spark, run_dir, "power_iteration")
    run_dir, vector = ranked_ids(tables.host_links(spark, tables_dir), run_dir, rounds, max_out_degree)
    vector = rounded(vector)
    write_once(write_tsv, vector, f"{run_dir}/text-{rounds}")
    return vector


def label_ranks(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS,
                max_out_degree: int = LIMIT, run_dir: str | None = None) -> DataFrame:
    """Ranks joined to labels, unmatched ids of both sides kept: rank, url.

    Also written as ``rank<TAB>url`` text with ``unknown`` for a missing rank.
    """
    run_dir, hosts = _run_dir(spark, run_dir, "label_ranks"), tables.hosts(spark, tables_dir)
    run_dir, vector = ranked_ids(tables.host_links(spark, tables_dir), run_dir, rounds, max_out_degree)
    labelled = ops.label_ranks(rounded(vector), ops.dedupe_labels(hosts))
    write_once(write_ranked_tsv, labelled, f"{fitting_folder(spark, f'{run_dir}/result', [hosts], rounds=rounds)}/labelled")
    return labelled


def drop_unranked(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS,
                  max_out_degree: int = LIMIT) -> DataFrame:
    """Labelled ranks with both a rank and a non-empty label (any order)."""
    vector = final_vector(spark, tables_dir, rounds, max_out_degree)
    labelled = ops.label_ranks(vector, ops.dedupe_labels(tables.hosts(spark, tables_dir)))
    return ops.drop_unranked(labelled)


def rank_hosts(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS,
               max_out_degree: int = LIMIT, run_dir: str | None = None) -> DataFrame:
    """Labelled hosts from lowest to highest rank: rank, url."""
    run_dir = _run_dir(spark, run_dir, "rank_hosts")
    return rank_graph(tables.host_links(spark, tables_dir), tables.hosts(spark, tables_dir),
                      run_dir, rounds, max_out_degree)


def top_ranked_hosts(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k best-ranked labelled hosts: position, rank, url."""
    return ops.top_ranked(drop_unranked(spark, tables_dir), k)


def dedupe_host_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One label per host id (the greatest string): id, host."""
    return ops.dedupe_labels(tables.hosts(spark, tables_dir))


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids with two or more distinct names: id, labels (ascending), chosen."""
    distinct = tables.hosts(spark, tables_dir).select("id", "host").distinct()
    return (distinct.groupBy("id")
            .agg(F.sort_array(F.collect_list("host")).alias("labels"),
                 F.max("host").alias("chosen"))
            .where(F.size("labels") >= 2))


def pruned_hubs_report(spark: SparkSession, tables_dir: str, max_out_degree: int = LIMIT) -> DataFrame:
    """Sources whose links the ranking drops: src, out_degree, host."""
    hubs = ops.pruned_sources(tables.host_links(spark, tables_dir), max_out_degree)
    labels = ops.dedupe_labels(tables.hosts(spark, tables_dir)).withColumnRenamed("id", "src")
    return hubs.join(labels, "src", "left").select("src", "out_degree", "host")


def dangling_hosts(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS,
                   max_out_degree: int = LIMIT) -> DataFrame:
    """Ranked hosts with no surviving out-link: id, rank, pruned."""
    edges = tables.host_links(spark, tables_dir)
    run_dir = _run_dir(spark, None, "dangling_hosts")
    matrix = stored_matrix(edges, run_dir, max_out_degree)
    vector = rounded(iterate(matrix, run_dir, rounds))
    sources = matrix.select(F.col("src").alias("id")).distinct()
    hubs = ops.pruned_sources(edges, max_out_degree).select(F.col("src").alias("id"),
                                                             F.lit(True).alias("_hub"))
    return (vector.join(sources, "id", "left_anti").join(hubs, "id", "left")
            .select("id", F.col("value").alias("rank"),
                    F.coalesce("_hub", F.lit(False)).alias("pruned")))


def unranked_hosts(spark: SparkSession, tables_dir: str, max_out_degree: int = LIMIT) -> DataFrame:
    """Labelled hosts with no surviving in-link: id, host, in_links."""
    edges = tables.host_links(spark, tables_dir)
    matrix = ops.transition_matrix(edges, max_out_degree)
    ranked_ids = matrix.select(F.col("dst").alias("id")).distinct()
    in_links = edges.groupBy("dst").agg(F.count(F.lit(1)).alias("in_links")) \
        .withColumnRenamed("dst", "id")
    return (ops.dedupe_labels(tables.hosts(spark, tables_dir))
            .join(ranked_ids, "id", "left_anti")
            .join(in_links, "id", "left")
            .select("id", "host", F.coalesce("in_links", F.lit(0)).cast("long").alias("in_links")))


def unlabeled_ranked_ids(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS,
                         max_out_degree: int = LIMIT) -> DataFrame:
    """Ranked ids with no label or only empty labels: id, rank."""
    vector = final_vector(spark, tables_dir, rounds, max_out_degree)
    named = tables.hosts(spark, tables_dir).where(F.col("host") != "").select("id").distinct()
    return vector.join(named, "id", "left_anti").select("id", F.col("value").alias("rank"))


def host_link_profile(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS,
                      max_out_degree: int = LIMIT) -> DataFrame:
    """One row per host id seen anywhere: id, host, out_degree, in_degree, pruned, rank."""
    edges = tables.host_links(spark, tables_dir)
    outs = ops.out_degree(edges).withColumnRenamed("src", "id")
    ins = (edges.groupBy("dst").agg(F.count(F.lit(1)).alias("in_degree"))
           .withColumnRenamed("dst", "id"))
    labels = ops.dedupe_labels(tables.hosts(spark, tables_dir))
    vector = final_vector(spark, tables_dir, rounds, max_out_degree)
    out_deg = F.coalesce("out_degree", F.lit(0)).cast("long")
    return (labels.join(outs, "id", "full_outer").join(ins, "id", "full_outer")
            .join(vector, "id", "left")
            .select("id", "host", out_deg.alias("out_degree"),
                    F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
                    (out_deg > max_out_degree).alias("pruned"),
                    F.col("value").alias("rank")))


def rank_mass_by_round(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS,
                       max_out_degree: int = LIMIT) -> DataFrame:
    """Per round 0..rounds: total rank, ranked ids and non-zero ids."""
    run_dir = _run_dir(spark, None, "rank_mass_by_round")
    matrix = stored_matrix(tables.host_links(spark, tables_dir), run_dir, max_out_degree)
    iterate(matrix, run_dir, rounds)
    stored = (spark.read.schema("id BIGINT, value DOUBLE, round INT")
              .parquet(f"{run_dir}/rounds").where(F.col("round") <= rounds))
    return (stored.groupBy("round")
            .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("ranked"),
                 F.count_if(F.col("value") != 0).alias("nonzero"))
            .withColumn("total", significant("total")))


def rank_convergence(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS,
                     max_out_degree: int = LIMIT) -> DataFrame:
    """How much the rank vector still changes in each round: round, max_change,
    total_change (absolute differences to the previous round over all ranked hosts).

    Reads the stored round vectors; each round is a join of two vectors on id.
    """
    run_dir = _run_dir(spark, None, "rank_convergence")
    matrix = stored_matrix(tables.host_links(spark, tables_dir), run_dir, max_out_degree)
    iterate(matrix, run_dir, rounds)
    stored = (spark.read.schema("id BIGINT, value DOUBLE, round INT")
              .parquet(f"{run_dir}/rounds").where(F.col("round") <= rounds))
    previous = stored.select("id", (F.col("round") + 1).alias("round"),
                             F.col("value").alias("_prev"))
    change = F.abs(F.col("value") - F.col("_prev"))
    per_round = (stored.where(F.col("round") >= 1).join(previous, ["id", "round"], "inner")
                 .groupBy("round").agg(F.max(change).alias("max_change"),
                                       F.sum(change).alias("total_change")))
    return (per_round.withColumn("max_change", significant("max_change"))
            .withColumn("total_change", significant("total_change")))


def related_hosts(spark: SparkSession, tables_dir: str, k: int = 10, max_out_degree: int = LIMIT) -> DataFrame:
    """For every linked host the ``k`` hosts that share most of its linkers:
    id, position, related_id, related_host, shared, similarity."""
    labels = ops.dedupe_labels(tables.hosts(spark, tables_dir)).select(
        F.col("id").alias("related_id"), F.col("host").alias("related_host"))
    return ops.related_hosts(tables.host_links(spark, tables_dir), k, max_out_degree) \
        .join(labels, "related_id", "left").select("id", "position", "related_id", "related_host", "shared", "similarity")


def write_tsv_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         success_marker: bool = True) -> DataFrame:
    """Write the sorted ranks as rank<TAB>url text and read them back with the ranked reader."""
    from linkscope.sources.text import KEPT, read_ranked

    out_dir = _run_dir(spark, out_dir, "write_tsv")
    ranked = rank_hosts(spark, tables_dir)
    write_ranked_tsv(ranked, f"{out_dir}/text", success_marker)
    back = read_ranked(spark, f"{out_dir}/text")
    return back.where(F.col("status") == KEPT).select("rank", "url")


# ---- reference SQL (DuckDB, over views named after the tables) -------------------

def round_sql(expr: str) -> str:
    """DuckDB rounding of a reported value to ``REPORT_DIGITS`` significant digits."""
    return f"CAST(printf('%.{REPORT_DIGITS - 1}e', {expr}) AS DOUBLE)"


def rank_ctes(links: str = "host_links", rounds: int = ROUNDS, limit: int = LIMIT) -> str:
    """CTEs g_deg, g_matrix, g_v0 .. g_v<rounds>, g_final (reported values), g_labels
    and g_labelled over ``links``."""
    parts = [
        f"g_links AS (SELECT src, dst FROM {links})",
        "g_deg AS (SELECT src, count(*) AS d FROM g_links GROUP BY src)",
        f"g_matrix AS MATERIALIZED (SELECT l.dst, l.src, 1.0::DOUBLE / g.d AS weight "
        f"FROM g_links l JOIN g_deg g ON l.src = g.src WHERE g.d <= {limit})",
        "g_v0 AS (SELECT DISTINCT dst AS id, 1.0::DOUBLE AS value FROM g_matrix)",
    ]
    for r in range(1, rounds + 1):
        parts.append(
            f"g_v{r} AS MATERIALIZED (SELECT m.dst AS id, sum(m.weight * coalesce(v.value, 0.0)) AS value "
            f"FROM g_matrix m LEFT JOIN g_v{r - 1} v ON m.src = v.id GROUP BY m.dst)")
    parts.append(f"g_final AS (SELECT id, {round_sql('value')} AS value FROM g_v{rounds})")
    parts.append("g_labels AS (SELECT id, max(host) AS host FROM hosts GROUP BY id)")
    parts.append(
        "g_labelled AS (SELECT v.value AS rank, l.host AS url, coalesce(v.id, l.id) AS id "
        "FROM g_final v FULL OUTER JOIN g_labels l ON v.id = l.id)")
    return ",\n".join(parts)


_G = f"WITH {rank_ctes()}"

OUT_DEGREE_SQL = "SELECT src, count(*) AS out_degree FROM host_links GROUP BY src"

IN_DEGREE_SQL = """SELECT dst, count(*) AS in_degree, count(DISTINCT src) AS sources
FROM host_links GROUP BY dst"""

PRUNE_HUBS_SQL = f"""{_G}
SELECT l.src, l.dst FROM host_links l JOIN g_deg g ON l.src = g.src WHERE g.d <= {LIMIT}"""

TRANSITION_MATRIX_SQL = f"{_G}\nSELECT dst, src, weight FROM g_matrix"

INITIAL_VECTOR_SQL = f"{_G}\nSELECT id, value FROM g_v0"

PARTIAL_PRODUCTS_SQL = f"""{_G}
SELECT m.dst AS id, m.weight * coalesce(v.value, 0.0) AS value
FROM g_matrix m LEFT JOIN g_v0 v ON m.src = v.id"""

ROW_SUM_SQL = f"{_G}\nSELECT id, {round_sql('value')} AS value FROM g_v1"

POWER_ITERATION_SQL = f"{_G}\nSELECT id, value FROM g_final"

LABEL_RANKS_SQL = f"{_G}\nSELECT rank, url FROM g_labelled"

DROP_UNRANKED_SQL = f"""{_G}
SELECT rank, url FROM g_labelled WHERE rank IS NOT NULL AND url IS NOT NULL AND url <> ''"""

RANK_HOSTS_SQL = DROP_UNRANKED_SQL

WRITE_TSV_SQL = DROP_UNRANKED_SQL

TOP_RANKED_HOSTS_SQL = f"""{_G}
SELECT CAST(row_number() OVER (ORDER BY rank DESC, url ASC) AS INTEGER) AS position, rank, url
FROM g_labelled WHERE rank IS NOT NULL AND url IS NOT NULL AND url <> ''
ORDER BY rank DESC, url ASC LIMIT 100"""

RELATED_HOSTS_SQL = f"""{_G},
kept AS (SELECT DISTINCT l.src, l.dst FROM host_links l JOIN g_deg g ON l.src = g.src WHERE g.d <= {LIMIT}),
linkers AS (SELECT dst, count(*) AS n FROM kept GROUP BY dst),
pairs AS (SELECT a.dst AS id, b.dst AS related_id, count(*) AS shared
          FROM kept a JOIN kept b ON a.src = b.src AND a.dst <> b.dst GROUP BY ALL),
compared AS (SELECT p.*, p.shared / (x.n + y.n - p.shared) AS similarity
             FROM pairs p JOIN linkers x ON x.dst = p.id JOIN linkers y ON y.dst = p.related_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY similarity DESC, related_id) AS position FROM compared)
SELECT r.id, CAST(r.position AS INTEGER) AS position, r.related_id, l.host AS related_host, r.shared, r.similarity
FROM ranked r LEFT JOIN g_labels l ON l.id = r.related_id WHERE r.position <= 10"""

DEDUPE_HOST_LABELS_SQL = "SELECT id, max(host) AS host FROM hosts GROUP BY id"

LABEL_CONFLICTS_SQL = """SELECT id, list(host ORDER BY host) AS labels, max(host) AS chosen
FROM (SELECT DISTINCT id, host FROM hosts) GROUP BY id HAVING count(*) >= 2"""

PRUNED_HUBS_REPORT_SQL = f"""{_G}
SELECT g.src, g.d AS out_degree, l.host FROM g_deg g LEFT JOIN g_labels l ON g.src = l.id
WHERE g.d > {LIMIT}"""

DANGLING_HOSTS_SQL = f"""{_G}
SELECT v.id, v.value AS rank, coalesce(g.d > {LIMIT}, FALSE) AS pruned
FROM g_final v LEFT JOIN g_deg g ON v.id = g.src
WHERE v.id NOT IN (SELECT src FROM g_matrix)"""

UNRANKED_HOSTS_SQL = f"""{_G}
SELECT l.id, l.host, (SELECT count(*) FROM host_links h WHERE h.dst = l.id) AS in_links
FROM g_labels l WHERE l.id NOT IN (SELECT dst FROM g_matrix)"""

UNLABELED_RANKED_IDS_SQL = f"""{_G}
SELECT v.id, v.value AS rank FROM g_final v
WHERE v.id NOT IN (SELECT id FROM hosts WHERE host <> '')"""

HOST_LINK_PROFILE_SQL = f"""{_G},
ids AS (SELECT id FROM hosts UNION SELECT src FROM host_links UNION SELECT dst FROM host_links),
ins AS (SELECT dst, count(*) AS n FROM host_links GROUP BY dst)
SELECT i.id, l.host, coalesce(g.d, 0) AS out_degree, coalesce(n.n, 0) AS in_degree,
       coalesce(g.d, 0) > {LIMIT} AS pruned, v.value AS rank
FROM ids i LEFT JOIN g_labels l ON i.id = l.id LEFT JOIN g_deg g ON i.id = g.src
LEFT JOIN ins n ON i.id = n.dst LEFT JOIN g_final v ON i.id = v.id"""

RANK_MASS_BY_ROUND_SQL = f"{_G}\n" + "\nUNION ALL\n".join(
    f"SELECT CAST({r} AS INTEGER) AS round, {round_sql('sum(value)')} AS total, count(*) AS ranked, "
    f"count(*) FILTER (WHERE value <> 0) AS nonzero FROM g_v{r}" for r in range(ROUNDS + 1))

RANK_CONVERGENCE_SQL = f"{_G}\n" + "\nUNION ALL\n".join(
    f"SELECT CAST({r} AS INTEGER) AS round, {round_sql('max(abs(c.value - p.value))')} AS max_change, "
    f"{round_sql('sum(abs(c.value - p.value))')} AS total_change "
    f"FROM g_v{r} c JOIN g_v{r - 1} p ON c.id = p.id" for r in range(1, ROUNDS + 1))
