"""Exact and fuzzy matching of input rows against a master catalog.

Rows are first matched on their exact key. Unmatched rows are compared with their nearest master
rows by TF-IDF cosine similarity. Each candidate scores 100 times its cosine, minus penalties for
group and number conflicts, and the candidate with the highest positive score is selected.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions.text import extract_digit_runs
from wardlake.matching import scoring, similarity, tfidf
from wardlake.matching.specs import MatchSpec
from wardlake.operators.joins import first_per_key, lookup_join, top_n_per_key
from wardlake.operators.partitioning import repartition_if_small
from wardlake.session import run_concurrently
from wardlake.sources.folders import materialize
from wardlake.sources.store import TableStore, create_scratch_store

_DOCUMENT_KEY = ["scope", "document"]
# Text normalization is expensive per row, so even a table this small is worth repartitioning.
_REPARTITION_THRESHOLD_BYTES = 400_000


class Matcher:
    """Record matcher that is fitted once on a master catalog and reused across inputs.

    Both tables need a unique id column. Ties between master rows are broken by lowest id. If
    ``scope_column`` is set, the master is split into independent catalogs, and each input row is
    matched only within its own scope.
    """

    def __init__(self, spec: MatchSpec):
        self.spec = spec
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, spec: MatchSpec) -> Matcher:
        """Load the index saved to ``folder`` by :meth:`fit`. ``spec`` must be the one used to build it."""
        matcher = cls(spec)
        matcher._tables = TableStore(spark, folder).tables()
        if "weights" not in matcher._tables:
            raise FileNotFoundError(f"{folder} holds no fitted matcher")
        return matcher

    def fit(
        self,
        master: DataFrame,
        id_column: str = "row_id",
        *,
        scope_column: str | None = None,
        folder: str | None = None,
    ) -> Matcher:
        """Index the master catalog. Pass ``folder`` to persist the index across Spark applications."""
        spark = master.sparkSession
        term_lengths = self.spec.term_lengths
        store = (
            create_scratch_store(spark) if folder is None else TableStore(spark, folder)
        )
        normalized = self._describe(master, id_column, scope_column)
        with store.run() as run:
            master_rows = run.replace(
                "master", first_per_key(normalized, ["scope", "exact_key"], ["id"])
            )
            vocabulary = run.replace(
                "vocabulary", tfidf.fit_vocabulary(master_rows, term_lengths)
            )
            weights = run.replace(
                "weights",
                tfidf.compute_term_weights(
                    _deduplicate_documents(master_rows), vocabulary, term_lengths
                ),
            )
            if folder is not None:
                run.replace_all(self._search_tables(weights))
        self._tables = store.tables()
        return self

    @property
    def master(self) -> DataFrame:
        """The first master row per exact key, with its document and match group."""
        return self._table("master")

    @property
    def vocabulary(self) -> DataFrame:
        """The master's terms, with ``doc_freq`` and ``idf``."""
        return self._table("vocabulary")

    def transform(
        self,
        inputs: DataFrame,
        id_column: str = "row_id",
        *,
        scope_column: str | None = None,
    ) -> DataFrame:
        """Return L2-normalized TF-IDF weights for each input row, dropping out-of-vocabulary terms."""
        documents = self._describe(inputs, id_column, scope_column).withColumnRenamed(
            "id", "doc_id"
        )
        weights = tfidf.compute_term_weights(
            documents, self.vocabulary, self.spec.term_lengths
        )
        return weights.select(
            F.col("doc_id").alias(id_column), "term", "term_count", "weight"
        )

    def similar_pairs(
        self,
        inputs: DataFrame,
        min_cosine: float,
        id_column: str = "row_id",
        *,
        scope_column: str | None = None,
    ) -> DataFrame:
        """Return all (input id, ``master_id``) pairs with a ``cosine`` of at least ``min_cosine``."""
        master = self.master
        input_rows = materialize(
            self._describe(inputs, id_column, scope_column), "inputs"
        )
        index_tables = self._table("weights"), self._search_table("vectors")
        pairs = similarity.find_similar_pairs(
            self._weigh(input_rows), *index_tables, min_cosine
        )
        input_ids = _add_doc_ids(input_rows).select(
            "scope", "doc_id", F.col("id").alias("input_id")
        )
        master_ids = _add_doc_ids(master).select(
            "scope",
            F.col("doc_id").alias("master_doc_id"),
            F.col("id").alias("master_id"),
        )
        master_matches = lookup_join(
            master_ids, pairs, ["scope", "master_doc_id"], "master_id", "inner"
        )
        return lookup_join(
            input_ids, master_matches, ["scope", "doc_id"], "input_id", "inner"
        ).select(F.col("input_id").alias(id_column), "master_id", "cosine")

    def candidates(
        self,
        inputs: DataFrame,
        id_column: str = "row_id",
        *,
        scope_column: str | None = None,
    ) -> DataFrame:
        """Return each input's nearest master rows with their ``candidate_rank``, penalties and score."""
        normalized = self._describe(inputs, id_column, scope_column)
        with_shortlists = self._with_shortlists(normalized, F.lit(True), min_cosine=0.0)
        return scoring.explode_candidates(with_shortlists, self.spec).withColumnRenamed(
            "id", id_column
        )

    def match(
        self,
        inputs: DataFrame,
        id_column: str = "row_id",
        *,
        scope_column: str | None = None,
        near_misses: bool = True,
    ) -> DataFrame:
        """Return one row per input with its id, ``master_id``, unrounded ``score`` and ``REPORT_COLUMNS``.

        A best candidate below the threshold is still reported, with status 'No Encontrado'.
        ``near_misses=False`` skips searching for these, which is faster and finds the same matches.
        """
        exact_lookup = self.master.filter(F.col("exact_key") != "")
        exact_lookup = exact_lookup.select(
            "scope", "exact_key", _match_struct().alias("exact")
        )
        normalized = self._describe(inputs, id_column, scope_column)
        with_exact_matches = lookup_join(
            normalized, exact_lookup, ["scope", "exact_key"], "id", costly=True
        )
        min_score = 0 if near_misses else self.spec.threshold
        with_shortlists = self._with_shortlists(
            with_exact_matches, F.isnull("exact"), round(min_score / 100, 9)
        )
        return scoring.select_best_matches(
            with_shortlists, self.spec, min_score
        ).withColumnRenamed("id", id_column)

    def _table(self, name: str) -> DataFrame:
        if not self._tables:
            raise RuntimeError("Fit the matcher on a master before using it")
        return self._tables[name]

    def _describe(
        self, df: DataFrame, id_column: str, scope_column: str | None
    ) -> DataFrame:
        text_columns = ("document", "exact_key", "match_group")
        return self.spec.describe(
            repartition_if_small(df, id_column, _REPARTITION_THRESHOLD_BYTES)
        ).select(
            (F.lit(0) if scope_column is None else F.col(scope_column)).alias("scope"),
            F.col(id_column).alias("id"),
            F.col(self.spec.key_column).cast("string").alias("key"),
            F.col(self.spec.label_column).cast("string").alias("label"),
            *(F.coalesce(name, F.lit("")).alias(name) for name in text_columns),
        )

    def _weigh(self, df: DataFrame) -> DataFrame:
        weights = tfidf.compute_term_weights(
            _deduplicate_documents(df), self.vocabulary, self.spec.term_lengths
        )
        return materialize(weights.drop("tail_key", "term_count"), "weights")

    def _search_tables(self, weights: DataFrame) -> dict[str, DataFrame]:
        postings = similarity.rank_postings(weights, self.spec.candidates)
        return {"vectors": similarity.as_vectors(weights), "postings": postings}

    def _search_table(self, name: str) -> DataFrame:
        """Return a search table. Persisted indexes include it; scratch indexes build it lazily."""
        if name not in self._tables:
            self._tables[name] = materialize(
                self._search_tables(self._table("weights"))[name], name
            )
        return self._tables[name]

    def _with_shortlists(
        self, normalized: DataFrame, needs_search: Column, min_cosine: float
    ) -> DataFrame:
        """Add a ``shortlist`` of the nearest master rows to each row where ``needs_search`` is true.

        Documents are deduplicated first, so each is searched only once.
        """
        k = self.spec.candidates

        def prepare_inputs() -> tuple[DataFrame, DataFrame]:
            materialized = materialize(normalized, "inputs")
            return materialized, self._weigh(materialized.filter(needs_search))

        table_loaders = (
            partial(self._search_table, name) for name in ("vectors", "postings")
        )
        (input_rows, weights), vectors, postings = run_concurrently(
            normalized.sparkSession, prepare_inputs, *table_loaders
        )
        neighbors = similarity.find_nearest_neighbors(
            weights, vectors, postings, k, min_cosine
        )
        # Master rows with the same document tie, so only the k lowest ids can be shortlisted.
        master_candidates = top_n_per_key(self.master, _DOCUMENT_KEY, ["id"], k).select(
            "scope",
            F.min("id").over(Window.partitionBy(*_DOCUMENT_KEY)).alias("master_doc_id"),
            _match_struct().alias("match"),
            extract_digit_runs(F.col("document")).alias("master_numbers"),
        )
        documents = _deduplicate_documents(input_rows.filter(needs_search)).withColumn(
            "numbers", extract_digit_runs(F.col("document"))
        )
        number_conflict = scoring.has_number_conflict(
            F.col("numbers"), F.col("master_numbers")
        )
        candidate = F.struct(
            (-F.col("cosine")).alias("order"),
            "match",
            "cosine",
            number_conflict.alias("clash"),
        )
        shortlists = (
            lookup_join(
                neighbors,
                master_candidates,
                ["scope", "master_doc_id"],
                "doc_id",
                "inner",
                costly=True,
            )
            .join(documents, ["scope", "doc_id"])
            .groupBy("doc_id", *_DOCUMENT_KEY)
            .agg(
                F.slice(F.sort_array(F.collect_list(candidate)), 1, k).alias(
                    "shortlist"
                )
            )
        )
        return lookup_join(input_rows, shortlists.drop("doc_id"), _DOCUMENT_KEY, "id")


def _deduplicate_documents(df: DataFrame) -> DataFrame:
    """Return one row per scope and document, using the lowest row id as ``doc_id``."""
    return df.groupBy(*_DOCUMENT_KEY).agg(F.min("id").alias("doc_id"))


def _add_doc_ids(df: DataFrame) -> DataFrame:
    return lookup_join(df, _deduplicate_documents(df), _DOCUMENT_KEY, "id", "inner")


def _match_struct() -> Column:
    return F.struct("id", "key", "label", "match_group")
