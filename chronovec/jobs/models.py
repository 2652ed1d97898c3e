"""Jobs over stored model tables: draws, checkpoints, fit history and prediction logs.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds ``example_draws``, ``embedding_checkpoints``,
``classifier_checkpoints``, ``fit_history``, ``prediction_log``, ``probe_texts`` and ``word_pieces`` (and the post
export for jobs that score post sequences).
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronovec.operators import draws as draw_ops
from chronovec.operators import metrics as met
from chronovec.operators.vectors import init_embeddings as init_vectors
from chronovec.operators.vectors import knn_l2 as knn
from chronovec.operators.vectors import lookup_vectors, sum_vectors_dense
from chronovec.session import materialize, new_work_dir, work_root
from chronovec.sources.models import checkpoint_layers, checkpoint_vectors, layers_to_numpy
from chronovec.sources.tables import read_table

RUN = "run-a"
STEP = 400
CLASSIFIER_RUN = "ft-frozen"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def valid_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    draws = _t(spark, data_dir, "example_draws")
    checked = draw_ops.validate_draws(draws, _t(spark, data_dir, "word_pieces"))
    return checked.where(F.col("valid")).drop("reason", "valid")


def checkpoint_cells(spark: SparkSession, data_dir: str, run_id: str = RUN, step: int = STEP) -> DataFrame:
    ckpt = _t(spark, data_dir, "embedding_checkpoints")
    t = checkpoint_vectors(ckpt, run_id, step, "target")
    c = checkpoint_vectors(ckpt, run_id, step, "context")
    return draw_ops.score_cells(valid_draws(spark, data_dir), t, c)


# --- draws -----------------------------------------------------------------------------------------------------


def validate_example_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored draw with its first failing check; invalid draws are also written to a quarantine table."""
    draws = _t(spark, data_dir, "example_draws")
    checked = draw_ops.validate_draws(draws, _t(spark, data_dir, "word_pieces"))
    stored = materialize(checked, new_work_dir(spark, "draw-checks"))
    stored.where(~F.col("valid")).write.mode("overwrite").parquet(new_work_dir(spark, "draw-quarantine"))
    return stored.select("example_id", "valid", "reason")


VALIDATE_EXAMPLE_DRAWS_SQL = """
WITH b AS (SELECT min(token_id) AS lo, max(token_id) AS hi FROM word_pieces),
r AS (
  SELECT d.example_id,
    CASE WHEN d.context IS NULL THEN 'null_context'
         WHEN len(d.context) <> len(d.labels) OR len(d.context) <> 11 THEN 'length'
         WHEN d.target < b.lo OR d.target > b.hi
              OR len(list_filter(d.context, lambda x: x IS NULL OR x < b.lo OR x > b.hi)) > 0 THEN 'id_range'
         WHEN d.labels <> list_concat([1.0::DOUBLE], list_transform(range(len(d.labels) - 1), lambda x: 0.0::DOUBLE)) THEN 'labels'
    END AS reason
  FROM example_draws d, b)
SELECT example_id, reason IS NULL AS valid, reason FROM r
"""


def decode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token text of each stored draw's target and context ids."""
    return draw_ops.decode_draws(_t(spark, data_dir, "example_draws"), _t(spark, data_dir, "word_pieces"))


DECODE_TOKENS_SQL = """
WITH c AS (SELECT d.example_id, i, d.context[i] AS cid FROM example_draws d, range(1, coalesce(len(d.context), 0) + 1) r(i)),
n AS (SELECT c.example_id, list(w.token ORDER BY c.i) AS context_tokens FROM c LEFT JOIN word_pieces w ON w.token_id = c.cid
      GROUP BY c.example_id)
SELECT d.example_id, w.token AS target_token,
       CASE WHEN d.context IS NULL THEN NULL ELSE coalesce(n.context_tokens, []::VARCHAR[]) END AS context_tokens
FROM example_draws d LEFT JOIN word_pieces w ON w.token_id = d.target LEFT JOIN n ON n.example_id = d.example_id
"""


def lookup_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored draw's target vector from the run-a step-400 target table; an unknown id fails the job."""
    draws = _t(spark, data_dir, "example_draws").select("example_id", "target")
    t = checkpoint_vectors(_t(spark, data_dir, "embedding_checkpoints"), RUN, STEP, "target")
    return lookup_vectors(draws, t, "target").select("example_id", "target", "vector")


# --- scores and metrics ----------------------------------------------------------------------------------------

CELLS_SQL = f"""
WITH b AS (SELECT min(token_id) AS lo, max(token_id) AS hi FROM word_pieces),
d AS (
  SELECT d.* FROM example_draws d, b
  WHERE d.context IS NOT NULL AND len(d.context) = len(d.labels) AND len(d.context) = 11
    AND d.target BETWEEN b.lo AND b.hi AND len(list_filter(d.context, lambda x: x IS NULL OR x < b.lo OR x > b.hi)) = 0
    AND d.labels = list_concat([1.0::DOUBLE], list_transform(range(len(d.labels) - 1), lambda x: 0.0::DOUBLE))),
t AS (SELECT token_id, vector FROM embedding_checkpoints WHERE run_id = '{RUN}' AND step = {STEP} AND matrix = 'target'),
c AS (SELECT token_id, vector FROM embedding_checkpoints WHERE run_id = '{RUN}' AND step = {STEP} AND matrix = 'context'),
x AS (SELECT d.example_id, d.epoch, d.target, CAST(i - 1 AS INTEGER) AS j, d.context[i] AS context_id, d.labels[i] AS label
      FROM d, range(1, 12) r(i))
SELECT x.example_id, x.epoch, x.j, x.context_id, x.label,
       list_sum(list_transform(range(1, len(t.vector) + 1), lambda k: CAST(t.vector[k] AS DOUBLE) * CAST(c.vector[k] AS DOUBLE))) AS z
FROM x JOIN t ON t.token_id = x.target JOIN c ON c.token_id = x.context_id
"""


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``z = T[target]·C[context_j]`` for every context entry of the valid stored draws."""
    return checkpoint_cells(spark, data_dir).select("example_id", "j", "context_id", "label", "z")


SCORE_PAIRS_SQL = f"SELECT example_id, j, context_id, label, z FROM ({CELLS_SQL})"


def bce_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-entropy over all scored cells, per epoch."""
    cells = checkpoint_cells(spark, data_dir)
    return cells.groupBy("epoch").agg(F.count(F.lit(1)).alias("n_cells"), F.avg(met.bce_cell("z", "label")).alias("loss"))


BCE_LOSS_SQL = f"""
SELECT epoch, count(*) AS n_cells, avg(greatest(z, 0) - z * label + ln(1 + exp(-abs(z)))) AS loss
FROM ({CELLS_SQL}) GROUP BY epoch
"""


def top1_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of draws whose positive scores at least as high as every negative, per epoch."""
    per = draw_ops.draw_scores(checkpoint_cells(spark, data_dir))
    return per.groupBy("epoch").agg(F.count(F.lit(1)).alias("n_draws"), F.avg("hit").alias("accuracy"))


TOP1_SQL = f"""
WITH s AS (SELECT example_id, epoch, max(CASE WHEN j = 0 THEN z END) AS z0, max(CASE WHEN j > 0 THEN z END) AS zm,
                  sum(greatest(z, 0) - z * label + ln(1 + exp(-abs(z)))) AS l, count(*) AS n
           FROM ({CELLS_SQL}) GROUP BY example_id, epoch)
"""

TOP1_ACCURACY_SQL = TOP1_SQL + """
SELECT epoch, count(*) AS n_draws, avg(CASE WHEN zm IS NULL OR z0 >= zm THEN 1.0 ELSE 0.0 END) AS accuracy
FROM s GROUP BY epoch
"""


def evaluate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss and top-1 accuracy of the run-a step-400 checkpoint per epoch, plus all epochs together."""
    per = draw_ops.draw_scores(checkpoint_cells(spark, data_dir))
    return per.rollup("epoch").agg(
        F.count(F.lit(1)).alias("n_draws"),
        (F.sum("loss_sum") / F.sum("n_cells")).alias("loss"),
        F.avg("hit").alias("accuracy"),
    )


EVALUATE_EMBEDDINGS_SQL = TOP1_SQL + """
SELECT epoch, count(*) AS n_draws, sum(l) / sum(n) AS loss,
       avg(CASE WHEN zm IS NULL OR z0 >= zm THEN 1.0 ELSE 0.0 END) AS accuracy
FROM s GROUP BY ROLLUP (epoch)
"""


def logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct logged predictions with a score and a label."""
    log = _t(spark, data_dir, "prediction_log").dropDuplicates(["pred_id"])
    return log.where(F.col("score").isNotNull() & F.col("label").isNotNull())


def auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUROC of the logged scores over each whole split."""
    return met.auroc(logged_scores(spark, data_dir), ["split"])


LOGGED_SQL = """
SELECT * FROM (SELECT DISTINCT ON (pred_id) * FROM prediction_log ORDER BY pred_id) WHERE score IS NOT NULL AND label IS NOT NULL
"""


def auroc_sql(keys: list[str]) -> str:
    """Exact AUROC per group as SQL over the logged scores: pairwise comparison, ties counting one half."""
    k = ", ".join(keys)
    a_k = ", ".join(f"a.{c}" for c in keys)
    on = " AND ".join(f"a.{c} = b.{c}" for c in keys)
    return f"""
WITH l AS ({LOGGED_SQL}),
pn AS (SELECT {k}, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS p, sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS n
       FROM l GROUP BY {k}),
pairs AS (SELECT {a_k}, sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS w
          FROM l a JOIN l b ON {on} WHERE a.label = 1 AND b.label <> 1 GROUP BY {a_k})
SELECT pn.*, CASE WHEN pn.p = 0 OR pn.n = 0 THEN NULL ELSE pairs.w / (pn.p * pn.n) END AS auroc
FROM pn LEFT JOIN pairs USING ({k})
"""


AUROC_SQL = f"SELECT split, p::BIGINT AS p, n::BIGINT AS n, auroc FROM ({auroc_sql(['split'])})"


def auroc_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUROC per batch (0 for a one-class batch) and the batch-size-weighted mean per split."""
    scored = logged_scores(spark, data_dir)
    per = met.auroc(scored, ["split", "batch_id"], zero_for_one_class=True)
    per = per.select("split", "batch_id", (F.col("p") + F.col("n")).alias("rows"), "auroc")
    total = per.groupBy("split").agg(
        F.lit(None).cast("bigint").alias("batch_id"),
        F.sum("rows").alias("rows"),
        (F.sum(F.col("rows") * F.col("auroc")) / F.sum("rows")).alias("auroc"),
    )
    return per.unionByName(total)


AUROC_PER_BATCH_SQL = f"""
WITH b AS (SELECT split, batch_id, (p + n)::BIGINT AS rows, coalesce(auroc, 0.0) AS auroc FROM ({auroc_sql(['split', 'batch_id'])}))
SELECT * FROM b
UNION ALL SELECT split, NULL, sum(rows)::BIGINT, sum(rows * auroc) / sum(rows) FROM b GROUP BY split
"""


def evaluation_history(spark: SparkSession) -> str:
    """The table of all evaluations under the session's shared folder, partitioned by when each one was made."""
    return f"{work_root(spark)}/evaluation-history"


def add_to_history(report: DataFrame) -> DataFrame:
    """Append an evaluation's ``stage, step, split, metric, value`` to the history table; returns these rows alone."""
    made = f"{datetime.now(UTC):%Y-%m-%dT%H.%M.%S}-{uuid.uuid4().hex[:8]}"
    return materialize(report, f"{evaluation_history(report.sparkSession)}/evaluation={made}")


def evaluate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss and exact AUROC of the logged scores per split and model step; appended to a history table."""
    scored = logged_scores(spark, data_dir)
    keys = ["split", "model_step"]
    loss = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(met.bce_cell("score", F.col("label").cast("double"))).alias("loss")
    )
    area = met.auroc(scored, keys).select(*keys, "auroc")
    out = loss.join(area, keys).select("split", "model_step", "n", "loss", "auroc")
    report = out.select(
        F.lit("finetune").alias("stage"), F.col("model_step").alias("step"), "split",
        F.explode(F.array(
            F.struct(F.lit("loss").alias("metric"), F.col("loss").alias("value")),
            F.struct(F.lit("auroc").alias("metric"), F.col("auroc").alias("value")),
        )).alias("_m"),
    ).select("stage", "step", "split", "_m.metric", "_m.value")
    add_to_history(report)
    return out


EVALUATE_CLASSIFIER_SQL = f"""
WITH l AS ({LOGGED_SQL}),
x AS (SELECT split, model_step, count(*) AS n, avg(greatest(score, 0) - score * label + ln(1 + exp(-abs(score)))) AS loss
      FROM l GROUP BY ALL)
SELECT x.split, x.model_step, x.n, x.loss, a.auroc FROM x JOIN ({auroc_sql(['split', 'model_step'])}) a USING (split, model_step)
"""


def evaluate_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form history rows for the embedding checkpoint and the logged classifier scores, appended to the history table."""
    emb = evaluate_embeddings(spark, data_dir).where(F.col("epoch").isNull())
    pre = emb.select(
        F.lit("pretrain").alias("stage"), F.lit(STEP).cast("bigint").alias("step"), F.lit("val").alias("split"),
        F.explode(F.array(
            F.struct(F.lit("loss").alias("metric"), F.col("loss").alias("value")),
            F.struct(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value")),
        )).alias("_m"),
    ).select("stage", "step", "split", "_m.metric", "_m.value")
    scored = logged_scores(spark, data_dir)
    keys = ["split", "model_step"]
    loss = scored.groupBy(*keys).agg(F.avg(met.bce_cell("score", F.col("label").cast("double"))).alias("loss"))
    area = met.auroc(scored, keys).select(*keys, "auroc")
    fin = loss.join(area, keys).select(
        F.lit("finetune").alias("stage"), F.col("model_step").alias("step"), "split",
        F.explode(F.array(
            F.struct(F.lit("loss").alias("metric"), F.col("loss").alias("value")),
            F.struct(F.lit("auroc").alias("metric"), F.col("auroc").alias("value")),
        )).alias("_m"),
    ).select("stage", "step", "split", "_m.metric", "_m.value")
    return add_to_history(pre.unionByName(fin))


# --- model choice ----------------------------------------------------------------------------------------------


def best_checkpoint(spark: SparkSession, data_dir: str, metric: str = "loss", split: str = "val",
                    mode: str = "min") -> DataFrame:
    """Per run, the logged step with the best value of the monitored metric; ties to the earliest step."""
    hist = _t(spark, data_dir, "fit_history").distinct()
    cand = hist.where(
        (F.col("metric") == metric) & (F.col("split") == split) & F.col("step").isNotNull() & F.col("value").isNotNull()
    )
    best = met.best_rows(cand, ["run_id"], mode=mode, carry=["stage", "epoch"])
    return best.select("run_id", "stage", "epoch", "step", "value")


BEST_CHECKPOINT_SQL = """
WITH c AS (SELECT DISTINCT * FROM fit_history WHERE metric = 'loss' AND split = 'val' AND step IS NOT NULL AND value IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY value, step) AS k FROM c)
SELECT run_id, stage, epoch, step, value FROM r WHERE k = 1
"""


def best_stored_step(history: DataFrame, stored_steps: DataFrame, run_id: str, metric: str = "loss",
                     mode: str = "min") -> int:
    """The best validation step of ``run_id`` among the steps that have stored weights; none is an error."""
    h = history.where(
        (F.col("run_id") == run_id) & (F.col("split") == "val") & (F.col("metric") == metric) & F.col("value").isNotNull()
        & F.col("step").isNotNull()
    ).select("run_id", "step", "value").distinct()
    cand = h.join(stored_steps.where(F.col("run_id") == run_id).select("run_id", "step").distinct(), ["run_id", "step"])
    best = met.best_rows(cand, ["run_id"], mode=mode).first()
    if best is None:
        raise ValueError(f"run {run_id!r} has no stored step with a validation {metric}")
    return int(best["step"])


def restore_best_embeddings(spark: SparkSession, data_dir: str, run_id: str = RUN, metric: str = "loss",
                            mode: str = "min") -> DataFrame:
    """Both matrices of the stored step of ``run_id`` with the best validation metric."""
    ckpt = _t(spark, data_dir, "embedding_checkpoints")
    step = best_stored_step(_t(spark, data_dir, "fit_history"), ckpt, run_id, metric, mode)
    return checkpoint_vectors(ckpt, run_id, step).select(
        F.lit(run_id).alias("run_id"), F.lit(step).cast("bigint").alias("step"), "matrix", "token_id", "vector"
    )


def similar_authors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each author the ``k`` others whose timelines lie nearest, by the mean of their token vectors.

    Rare tokens count more: a token row weighs its inverse frequency.
    """
    from chronovec.jobs.posts import post_tokens
    from chronovec.operators.cells import nearest_entities

    best = restore_best_embeddings(spark, data_dir)
    target = best.where(F.col("matrix") == "target").select("token_id", F.col("vector").cast("array<double>").alias("vector"))
    weights = post_tokens(spark, data_dir).groupBy("entity_id", "token_id").agg(F.sum("inv_freq").alias("weight"))
    weights = materialize(weights, new_work_dir(spark, "author-tokens"))
    total = weights.groupBy("entity_id").agg(F.sum("weight").alias("total"))
    found = lookup_vectors(weights.join(total, "entity_id"), target, "token_id")
    means = sum_vectors_dense(
        found.withColumn("share", F.col("weight") / F.col("total")), ["entity_id"], "vector", weight_col="share"
    )
    found = nearest_entities(means.select(F.col("entity_id").alias("id"), "vector"), k)
    return found.select(F.col("query_id").alias("entity_id"), "rank", "neighbor_id", "sq_dist")


RESTORE_BEST_EMBEDDINGS_SQL = f"""
WITH h AS (SELECT DISTINCT run_id, step, value FROM fit_history
           WHERE run_id = '{RUN}' AND split = 'val' AND metric = 'loss' AND value IS NOT NULL AND step IS NOT NULL),
c AS (SELECT h.* FROM h WHERE step IN (SELECT step FROM embedding_checkpoints WHERE run_id = '{RUN}')),
b AS (SELECT step FROM c ORDER BY value, step LIMIT 1)
SELECT run_id, step, matrix, token_id, list_transform(vector, lambda x: CAST(x AS DOUBLE)) AS vector
FROM embedding_checkpoints WHERE run_id = '{RUN}' AND step = (SELECT step FROM b)
"""


def restore_best_classifier(spark: SparkSession, data_dir: str, run_id: str = CLASSIFIER_RUN, metric: str = "loss",
                            mode: str = "min") -> DataFrame:
    """All layer rows of the stored classifier step of ``run_id`` with the best validation metric."""
    ckpt = _t(spark, data_dir, "classifier_checkpoints")
    step = best_stored_step(_t(spark, data_dir, "fit_history"), ckpt, run_id, metric, mode)
    return checkpoint_layers(ckpt, run_id, step).select(
        F.lit(run_id).alias("run_id"), F.lit(step).cast("bigint").alias("step"), "layer", "unit", "weights", "bias"
    )


RESTORE_BEST_CLASSIFIER_SQL = f"""
WITH h AS (SELECT DISTINCT run_id, step, value FROM fit_history
           WHERE run_id = '{CLASSIFIER_RUN}' AND split = 'val' AND metric = 'loss' AND value IS NOT NULL AND step IS NOT NULL),
c AS (SELECT h.* FROM h WHERE step IN (SELECT step FROM classifier_checkpoints WHERE run_id = '{CLASSIFIER_RUN}')),
b AS (SELECT step FROM c ORDER BY value, step LIMIT 1)
SELECT run_id, step, layer, unit, list_transform(weights, lambda x: CAST(x AS DOUBLE)) AS weights, CAST(bias AS DOUBLE) AS bias
FROM classifier_checkpoints WHERE run_id = '{CLASSIFIER_RUN}' AND step = (SELECT step FROM b)
"""


def save_model_checkpoint(spark: SparkSession, data_dir: str, run_id: str = RUN) -> DataFrame:
    """Replay run-a's checkpoints in step order, keeping only the best by validation loss in the store."""
    from chronovec.plans.checkpoints import CheckpointStore

    ckpt = _t(spark, data_dir, "embedding_checkpoints").where(F.col("run_id") == run_id)
    hist = _t(spark, data_dir, "fit_history").where(
        (F.col("run_id") == run_id) & (F.col("split") == "val") & (F.col("metric") == "loss") & F.col("value").isNotNull()
        & F.col("step").isNotNull()
    ).select("step", "value").distinct()
    losses: dict[int, float] = {}
    for r in hist.collect():
        step = int(r["step"])
        losses[step] = min(losses.get(step, float(r["value"])), float(r["value"]))
    steps = sorted(int(r["step"]) for r in ckpt.select("step").distinct().collect())
    store = CheckpointStore(spark, new_work_dir(spark, "model-store"), mode="min")
    for step in steps:
        if step not in losses:
            continue
        rows = ckpt.where(F.col("step") == step).select("run_id", "step", "matrix", "token_id", "vector")
        store.offer(rows, step, losses[step])
    return store.read().select(
        "run_id", "step", "matrix", "token_id", F.transform("vector", lambda x: x.cast("double")).alias("vector")
    )


SAVE_MODEL_CHECKPOINT_SQL = RESTORE_BEST_EMBEDDINGS_SQL


# --- vectors and search ----------------------------------------------------------------------------------------


def init_embeddings(spark: SparkSession, data_dir: str, dim: int = 512, seed: int = 42, std: float = 1.0) -> DataFrame:
    """A random normal vector table over the word-piece ids."""
    return init_vectors(_t(spark, data_dir, "word_pieces").select("token_id"), dim, seed, std)


def knn_l2(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Exact ten nearest tokens to every non-special token in the run-a step-400 target vectors."""
    t = checkpoint_vectors(_t(spark, data_dir, "embedding_checkpoints"), RUN, STEP, "target")
    words = _t(spark, data_dir, "word_pieces").where(~F.col("is_special")).select("token_id")
    queries = t.join(words, "token_id").select(F.col("token_id").alias("query_id"), "vector")
    return knn(queries, t, k)


KNN_L2_SQL = f"""
WITH t AS (SELECT token_id, list_transform(vector, lambda x: CAST(x AS DOUBLE)) AS v FROM embedding_checkpoints
           WHERE run_id = '{RUN}' AND step = {STEP} AND matrix = 'target'),
q AS (SELECT t.* FROM t JOIN word_pieces w USING (token_id) WHERE NOT w.is_special),
d AS (SELECT q.token_id AS query_id, t.token_id,
             list_sum(list_transform(range(1, len(q.v) + 1), lambda k: (q.v[k] - t.v[k]) * (q.v[k] - t.v[k]))) AS sq_dist
      FROM q, t),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY sq_dist, token_id) AS INTEGER) AS rank FROM d)
SELECT query_id, rank, token_id, sq_dist FROM r WHERE rank <= 10
"""


def similar_post_words(spark: SparkSession, data_dir: str, k: int = 10, vectors: DataFrame | None = None) -> DataFrame:
    """The ten nearest tokens to each word piece of each probe text, in the best stored target vectors or others."""
    from chronovec.operators.tokens import tokenize_word_pieces

    vocab = _t(spark, data_dir, "word_pieces")
    t = vectors
    if t is None:
        best = restore_best_embeddings(spark, data_dir)
        t = best.where(F.col("matrix") == "target").select("token_id", "vector")
    probes = _t(spark, data_dir, "probe_texts")
    ids = tokenize_word_pieces(probes, vocab, text_col="text", boundary=False)
    special = vocab.where(F.col("is_special")).select(F.col("token_id").alias("_sid"))
    flat = ids.select("probe_id", "text", F.posexplode("token_ids").alias("_i", "query_token_id"))
    flat = flat.join(F.broadcast(special), flat["query_token_id"] == special["_sid"], "left_anti")
    # qpos numbers the probe's remaining word pieces from 0 in text order.
    from pyspark.sql import Window

    flat = flat.withColumn("qpos", (F.row_number().over(Window.partitionBy("probe_id").orderBy("_i")) - 1).cast("int"))
    distinct_q = flat.select(F.col("query_token_id").alias("token_id")).distinct()
    queries = t.join(distinct_q, "token_id").select(F.col("token_id").alias("query_id"), "vector")
    found = knn(queries, t, k)
    names = vocab.select("token_id", "token")
    out = flat.join(found, flat["query_token_id"] == found["query_id"]).join(F.broadcast(names), "token_id")
    return out.select("probe_id", "qpos", "query_token_id", "rank", "token_id", "token", "sq_dist")


def predict_post_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled vector and logit of every labelled post sequence under the stored models."""
    from chronovec.jobs.posts import post_tokens
    from chronovec.operators.classifier import predict
    from chronovec.operators.sequences import labeled_sequences

    seqs = labeled_sequences(post_tokens(spark, data_dir))
    t = checkpoint_vectors(_t(spark, data_dir, "embedding_checkpoints"), RUN, STEP, "target")
    params = layers_to_numpy(checkpoint_layers(_t(spark, data_dir, "classifier_checkpoints"), CLASSIFIER_RUN, STEP))
    return predict(seqs, t, params).select("entity_id", "record_id", "pooled", "logit")


def predict_with_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the plain prediction, but each mean covers its batch's padding positions."""
    from chronovec.jobs.posts import post_tokens
    from chronovec.operators.classifier import predict_padded
    from chronovec.operators.sequences import assign_batches, labeled_sequences

    seqs = labeled_sequences(post_tokens(spark, data_dir))
    batched = assign_batches(seqs, 512)
    t = checkpoint_vectors(_t(spark, data_dir, "embedding_checkpoints"), RUN, STEP, "target")
    params = layers_to_numpy(checkpoint_layers(_t(spark, data_dir, "classifier_checkpoints"), CLASSIFIER_RUN, STEP))
    return predict_padded(batched, t, params).select("entity_id", "record_id", "batch_id", "pooled", "logit")


def embedding_update_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clipped Nesterov step of run-a step 400 on the valid epoch-0 draws, from zero velocity."""
    from chronovec.operators.skipgram import update_step, with_zero_velocity

    ckpt = checkpoint_vectors(_t(spark, data_dir, "embedding_checkpoints"), RUN, STEP)
    model = with_zero_velocity(ckpt)
    batch = valid_draws(spark, data_dir).where(F.col("epoch") == 0)
    new, _ = update_step(model, batch, lr=1.0, momentum=0.99, nesterov=True, weight_decay=0.0, clip=1.0)
    return new.select("matrix", "token_id", "vector")
