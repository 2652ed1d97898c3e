"""Token splits that grow with every delivery of posts, without moving an author that is already in one.

Each delivery is stored as it comes: its tokenized posts, and the split of every author it brings for the first time. The
token table counts positions, times and frequencies over all deliveries, so it is built anew from the stored posts. It
appears in one step: a version's folders are written first, and one row in ``published`` then names it. What a broken run
leaves behind is never named and never read.

A delivery is known by the number and the hashes of its rows. Adding one again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronovec.functions.text import days_since
from chronovec.operators.split import attach_split, split_by_entity, write_by_split
from chronovec.plans.posts import TOKEN_COLUMNS, tokenize_records, weighted_tokens
from chronovec.session import materialize, path_exists

POST_COLUMNS = ["entity_id", "record_id", "ts", "label", "text"]
_PUBLISHED = "version long, delivery string"


class SplitStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def deliveries(self) -> list[str]:
        """The deliveries in the order in which they were added."""
        if not path_exists(self.spark, f"{self.path}/published"):
            return []
        return [r.delivery for r in self.spark.read.schema(_PUBLISHED).parquet(f"{self.path}/published").orderBy("version").collect()]

    def _read(self, table: str, deliveries: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path}/{table}/{name}" for name in deliveries])

    def add(self, posts: DataFrame, vocab: DataFrame, train_size: float = 0.8, seed: int = 42) -> bool:
        """Add valid posts (``entity_id, record_id, ts, label, text``); false if they are in the store already.

        Authors of earlier deliveries keep their split. The new ones are divided by a seeded shuffle of their own.
        """
        posts = posts.select(*POST_COLUMNS)
        rows = posts.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*POST_COLUMNS).cast("decimal(38,0)"))).first()
        name, known = f"{rows[0]}_{rows[1] or 0}".replace("-", "m"), self.deliveries()
        if name in known or not rows[0]:
            return False
        stored = materialize(tokenize_records(posts, vocab), f"{self.path}/posts/{name}")
        authors = stored.select("entity_id").distinct()
        if known:
            authors = authors.join(self._read("authors", known), "entity_id", "left_anti")
        split = split_by_entity(authors, train_size, seed, allow_empty=bool(known))
        split.select("entity_id", "split").write.mode("overwrite").parquet(f"{self.path}/authors/{name}")

        version, names = len(known), [*known, name]
        posts = self._read("posts", names)
        start = posts.agg(F.min("ts")).first()[0]
        # Whole posts meet their author's split, before they are taken apart into many rows.
        posts = attach_split(posts, self._read("authors", names)).withColumn("time", days_since(F.lit(start), F.col("ts")))
        write_by_split(weighted_tokens(posts, keep=("split",)), f"{self.path}/tokens/{version}")
        self.spark.createDataFrame([(version, name)], _PUBLISHED).coalesce(1).write.mode("append").parquet(f"{self.path}/published")
        return True

    def read(self) -> DataFrame:
        """The token table of all deliveries with each author's split."""
        known = self.deliveries()
        if not known:
            raise ValueError("the store holds no delivery")
        return self.spark.read.parquet(f"{self.path}/tokens/{len(known) - 1}").select(*TOKEN_COLUMNS, "split")
