"""Co-partition each user's rows with the lookup rows they reference.

Joining ratings to a large movie table scatters each user's rows across partitions, and regrouping
by user then shuffles the movie columns with every rating. Instead, this module hashes users into
groups of bounded size. Each task processes several groups sequentially, and a movie row is sent
once to each task that needs it. Rows are shuffled and buffered as compressed Arrow batches, which
are a fraction of the size of individual rows.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructField, StructType

from halfstar.functions.ratings import RATING_KEY
from halfstar.operators.joins import Lookup, attach, hot_keys, union_by_name
from halfstar.sources.scratch import materialize, release

MIN_GROUP_ROWS = 100_000
MAX_GROUP_VALUES = 6_000_000
GROUPS_PER_TASK = 8
MAX_ROWS_PER_BATCH = 500_000
MAX_BYTES_PER_BATCH = 64 << 20
TASK_MASK_COLUMN = "needed_by_tasks"


class UserGroups(AbstractContextManager):
    """Rows hash-partitioned into groups by ``user_id``. Pass ``n_rows`` to skip the row count.

    Inside a ``with`` block the groups are cached, so each ``map`` shuffles only its lookups.
    The groups are distributed across ``n_tasks`` tasks.
    """

    def __init__(self, rows: DataFrame, n_rows: int | None = None):
        self.rows = rows
        self._busy = None
        self._parcels = None
        self._masks = None
        self._n_groups = count_groups(rows, rows.count() if n_rows is None else n_rows)
        self.n_tasks = count_tasks(rows, self._n_groups)
        if (hot_users := hot_keys(rows, ["user_id"])) is not None:
            subsets = (
                self.rows.join(F.broadcast(hot_users), "user_id", how)
                for how in ("anti", "semi")
            )
            rows, self._busy = (subset.select(*self.rows.columns) for subset in subsets)
        self._usual = _with_group_id(rows, "user_id", self._n_groups)

    def __enter__(self) -> "UserGroups":
        self._masks = materialize(self._tasks_of_movies(), compact=True)
        self._parcels = _partition_by_task({0: self._usual}, self.n_tasks).persist()
        # Spark only uses a cached DataFrame's partitioning once the cache is populated.
        self._parcels.count()
        return self

    def __exit__(self, *exc_info) -> None:
        self._parcels.unpersist()
        release(self._masks)
        self._parcels = self._masks = None

    def map(
        self,
        lookups: list[Lookup],
        func: Callable[..., pa.Table],
        schema: StructType | str,
        hot_user_func: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``func`` to each group and its matching rows from user- or movie-keyed lookups.

        Hot users are not grouped: ``hot_user_func`` must apply the same logic to their rows
        without co-locating them.
        """
        group_results = self._results(lookups, func, schema, iter)
        return (
            group_results
            if self._busy is None
            else union_by_name(group_results, hot_user_func(self._busy))
        )

    def add_up(
        self,
        movies: list[Lookup],
        lookups: list[Lookup],
        func: Callable[..., pa.Table],
        columns: str,
        hot_user_func: Callable[[DataFrame], DataFrame],
        before_shuffle: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> DataFrame:
        """Sum the results of ``map`` by movie and join the columns of ``movies`` to the sums.

        The tables in ``movies`` must cover the same movies, with one row per movie. Results have
        ``movie_id`` and ``columns``, which are doubles or fixed-length arrays of doubles. Each task
        pre-aggregates its groups and passes the partial sums through ``before_shuffle``.
        """
        partial_aggregate, final_aggregate = _make_movie_aggregators(before_shuffle)
        partials = self._results(
            lookups, func, self.by_movie(columns), partial_aggregate
        )
        if self._busy is not None:
            partials = union_by_name(partials, hot_user_func(self._busy))
        n_groups = max(
            self.n_tasks, sum(table.n_bytes for table in movies) // MAX_BYTES_PER_BATCH
        )
        tables = [
            _with_group_id(df, "movie_id", n_groups)
            for df in (partials, *(t.rows for t in movies))
        ]
        dtypes = {name: dtype for table in movies for name, dtype in table.rows.dtypes}
        output_schema = ", ".join([*map(" ".join, dtypes.items()), columns])
        return apply_to_groups(tables, n_groups, final_aggregate, output_schema)

    def by_movie(self, columns: str) -> str:
        """Return a DDL schema with ``movie_id`` followed by the given columns."""
        return f"movie_id {dict(self.rows.dtypes)['movie_id']}, {columns}"

    def _results(
        self,
        lookups: list[Lookup],
        func: Callable,
        schema: StructType | str,
        merge: Callable,
    ) -> DataFrame:
        """Apply ``func`` to each group and combine each task's results with ``merge``."""
        tables = [self._usual, *map(self._copies, lookups)]
        shared_indices = [
            i for i, lookup in enumerate(lookups, 1) if "user_id" not in lookup.keys
        ]
        process_groups = _make_batch_reader(tables, func, shared_indices)
        if self._parcels is None:
            return _apply_per_task(
                tables,
                self.n_tasks,
                lambda batches: merge(process_groups(batches)),
                schema,
            )

        def process_cogroup(cached: pa.Table, incoming: pa.Table) -> pa.Table:
            return pa.concat_tables(
                list(merge(process_groups([cached, incoming]))) or [pa.table({})]
            )

        lookups_by_task = _partition_by_task(
            dict(enumerate(tables[1:], 1)), self.n_tasks
        ).groupBy("task")
        return (
            self._parcels.groupBy("task")
            .cogroup(lookups_by_task)
            .applyInArrow(process_cogroup, schema)
        )

    def _tasks_of_movies(self) -> DataFrame:
        rows = self._usual.withColumn("task", F.col("group") % self.n_tasks)
        by_movie = rows.groupBy("movie_id", F.expr("task - task % 64 AS first_task"))
        return by_movie.agg(F.expr("bit_or(shiftleft(1L, task % 64)) AS tasks"))

    def _copies(self, lookup: Lookup) -> DataFrame:
        """Assign a ``group`` to each lookup row.

        User rows go to the user's group. Movie rows are replicated to the first group of each
        task that needs them.
        """
        if "user_id" in lookup.keys:
            return _with_group_id(lookup.rows, "user_id", self._n_groups)
        if TASK_MASK_COLUMN in lookup.rows.columns:
            with_masks = lookup.rows.withColumns(
                {"first_task": F.lit(0), "tasks": F.col(TASK_MASK_COLUMN)}
            )
        else:
            masks = self._tasks_of_movies() if self._masks is None else self._masks
            with_masks = masks.join(lookup.rows, "movie_id")
        return (
            with_masks.withColumn(
                "bit", F.expr(f"explode(sequence(0, {min(self.n_tasks, 64) - 1}))")
            )
            .where("bit_get(tasks, bit) = 1")
            .selectExpr(
                *lookup.rows.drop(TASK_MASK_COLUMN).columns, "first_task + bit AS group"
            )
        )


def has_integer_ids(rows: DataFrame) -> bool:
    """Whether the ids are whole numbers, as groups need."""
    return all(
        isinstance(rows.schema[key].dataType, IntegralType) for key in RATING_KEY
    )


def should_group_by_user(rows: DataFrame, *lookups: Lookup) -> bool:
    """Whether joins would shuffle the rows, and their ids are whole numbers, as groups need."""
    return has_integer_ids(rows) and not all(lookup.is_small for lookup in lookups)


def attach_by_user(rows: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left join the lookups like ``attach``, shuffling the rows at most once, by user."""
    large_lookups = [lookup for lookup in lookups if not lookup.is_small]
    join_keys = [list(lookup.keys) for lookup in large_lookups]

    def join(joined: pa.Table, *tables: pa.Table) -> pa.Table:
        for table, keys in zip(tables, join_keys):
            left = joined.select(keys).append_column("left", [np.arange(len(joined))])
            right = table.select(keys).append_column("right", [np.arange(len(table))])
            matches = left.join(right, keys, use_threads=False)
            joined = joined.take(matches["left"])
            lookup_values = table.drop(keys).take(matches["right"])
            for name in lookup_values.column_names:
                joined = joined.append_column(name, lookup_values[name])
        return pa.Table.from_batches(joined.to_batches(65_536), joined.schema)

    if large_lookups:
        inputs = (rows, *(lookup.rows.drop(*lookup.keys) for lookup in large_lookups))
        schema = StructType(
            [StructField(f.name, f.dataType) for df in inputs for f in df.schema]
        )
        rows = UserGroups(rows).map(
            large_lookups,
            join,
            schema,
            lambda hot_rows: attach(hot_rows, *large_lookups),
        )
    return attach(rows, *(lookup for lookup in lookups if lookup.is_small))


def count_groups(rows: DataFrame, n_rows: int) -> int:
    """Return the number of groups: a multiple of the core count, except for small inputs."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    target_groups = n_cores * math.ceil(
        n_rows * len(rows.columns) / MAX_GROUP_VALUES / n_cores
    )
    return max(1, min(target_groups, n_rows // MIN_GROUP_ROWS))


def count_tasks(rows: DataFrame, n_groups: int) -> int:
    """Return the number of tasks: a multiple of the core count, capped at ``n_groups``."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return min(n_groups, n_cores * math.ceil(n_groups / GROUPS_PER_TASK / n_cores))


def task_masks(rows: DataFrame, n_rows: int) -> list[Column]:
    """Return the per-movie aggregate expression for ``TASK_MASK_COLUMN``.

    The column is a bitmask of the ``UserGroups(rows, n_rows)`` tasks that need the movie. A lookup
    that has it can be distributed without another scan of the rows and without a join.
    The list is empty if there are too many tasks for a 64-bit mask.
    """
    n_groups = count_groups(rows, n_rows)
    n_tasks = count_tasks(rows, n_groups)
    mask = F.expr(
        f"bit_or(shiftleft(1L, {_group_id_sql('user_id', n_groups)} % {n_tasks}))"
    )
    return [mask.alias(TASK_MASK_COLUMN)] if n_tasks <= 64 else []


def apply_to_groups(
    tables: list[DataFrame],
    n_groups: int,
    func: Callable[..., pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup the tables by ``group`` and apply ``func`` to each group in the first table.

    Groups are numbered from 0, with one task each. The ``group`` column is not passed to ``func``.
    """
    return _apply_per_task(tables, n_groups, _make_batch_reader(tables, func), schema)


def _group_id_sql(key: str, n_groups: int) -> str:
    return f"int(pmod(xxhash64(try_cast({key} AS bigint)), {n_groups}))"


def _with_group_id(rows: DataFrame, key: str, n_groups: int) -> DataFrame:
    return rows.withColumn("group", F.expr(_group_id_sql(key, n_groups)))


def _apply_per_task(
    tables: list[DataFrame], n_tasks: int, func: Callable, schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each task's serialized batches, streaming one result table at a time."""

    def stream_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            yield from result.to_batches(65_536)

    return (
        _partition_by_task(dict(enumerate(tables)), n_tasks)
        .groupBy("task")
        .applyInArrow(stream_results, schema)
    )


def _make_batch_reader(
    tables: list[DataFrame],
    func: Callable[..., pa.Table],
    shared_indices: Collection[int] = (),
) -> Callable:
    """Build an executor-side closure that deserializes batches and calls ``func`` per group.

    The tables at ``shared_indices`` are shared by a task's groups and filtered to each group's
    movies.
    """
    schemas = [to_arrow_schema(table.drop("group").schema) for table in tables]
    max_bytes = MAX_BYTES_PER_BATCH

    def filter_in_batches(chunks, movie_ids):
        buffer, n_bytes = [], 0
        for chunk in chunks:
            if n_bytes >= max_bytes:
                yield concat_and_filter(buffer, movie_ids)
                buffer, n_bytes = [], 0
            buffer.append(chunk)
            n_bytes += chunk.nbytes
        if buffer:
            yield concat_and_filter(buffer, movie_ids)

    def concat_and_filter(chunks, movie_ids):
        rows = pa.concat_tables(chunks)
        return rows.filter(pc.is_in(rows["movie_id"], movie_ids))

    def deserialize(payloads, schema, movie_ids=None):
        chunks = (
            pa.ipc.open_stream(payload.as_buffer()).read_all() for payload in payloads
        )
        chunks = list(
            chunks if movie_ids is None else filter_in_batches(chunks, movie_ids)
        )
        return pa.concat_tables(chunks or [schema.empty_table()]).combine_chunks()

    def process_groups(batches) -> Iterator[pa.Table]:
        payloads = [defaultdict(list) for _ in schemas]
        for batch in batches:
            routing_keys = (batch[name].to_pylist() for name in ("table", "group"))
            for table_index, group, payload in zip(*routing_keys, batch["parcel"]):
                payloads[table_index][
                    None if table_index in shared_indices else group
                ].append(payload)
        for group in sorted(payloads[0]):
            inputs = []
            for table_index, schema in enumerate(schemas):
                if table_index in shared_indices:
                    inputs.append(
                        deserialize(
                            payloads[table_index][None],
                            schema,
                            inputs[0]["movie_id"].unique(),
                        )
                    )
                else:
                    inputs.append(deserialize(payloads[table_index][group], schema))
            yield func(*inputs)

    return process_groups


def _make_movie_aggregators(
    before_shuffle: Callable[[np.ndarray], np.ndarray],
) -> tuple[Callable, Callable]:
    """Build executor-side closures for the partial (per-task) and final sums by movie."""

    def to_matrix(column):
        values = column.combine_chunks()
        flat = values.flatten() if pa.types.is_list(values.type) else values
        return flat.fill_null(0).to_numpy().reshape(len(values), -1)

    def to_arrow_array(sums, dtype):
        if not pa.types.is_list(dtype):
            return pa.array(sums.ravel())
        offsets = np.arange(len(sums) + 1, dtype=np.int32) * sums.shape[1]
        return pa.ListArray.from_arrays(offsets, sums.ravel())

    def accumulate(sums, movie_ids, result):
        indices = pc.index_in(result["movie_id"], movie_ids).to_numpy()
        for name in result.column_names[1:]:
            values = to_matrix(result[name])
            acc = sums.get(name, values[:0])
            sums[name] = np.pad(acc, [(0, len(movie_ids) - len(acc)), (0, 0)])
            for total, increments in zip(sums[name].T, values.T):
                np.add.at(total, indices, increments)

    def partial_aggregate(results: Iterator[pa.Table]) -> Iterator[pa.Table]:
        seen_ids, sums = [], {}
        for result in filter(len, results):
            seen_ids = [pa.chunked_array(seen_ids + result["movie_id"].chunks).unique()]
            accumulate(sums, seen_ids[0], result)
        if seen_ids:
            sums = {
                name: to_arrow_array(before_shuffle(matrix), result[name].type)
                for name, matrix in sums.items()
            }
            yield pa.Table.from_batches(
                pa.table({"movie_id": seen_ids[0], **sums}).to_batches(65_536)
            )

    def final_aggregate(
        partials: pa.Table, movies: pa.Table, *other_tables: pa.Table
    ) -> pa.Table:
        movie_ids, sums = partials["movie_id"].unique(), {}
        accumulate(sums, movie_ids, partials)
        sums = {
            name: to_arrow_array(matrix, partials[name].type)
            for name, matrix in sums.items()
        }
        movies = movies.filter(pc.is_in(movies["movie_id"], movie_ids, skip_nulls=True))
        for table in (*other_tables, pa.table({"movie_id": movie_ids, **sums})):
            aligned = table.take(
                pc.index_in(movies["movie_id"], table["movie_id"])
            ).drop("movie_id")
            for name in aligned.column_names:
                movies = movies.append_column(name, aligned[name])
        return movies

    return partial_aggregate, final_aggregate


def _partition_by_task(tables: dict[int, DataFrame], n_tasks: int) -> DataFrame:
    serialized = (
        _packed(rows).withColumn("table", F.lit(index))
        for index, rows in tables.items()
    )
    batches = union_by_name(*serialized).withColumn("task", F.col("group") % n_tasks)
    return batches.repartitionById(n_tasks, "task")


def _packed(rows: DataFrame) -> DataFrame:
    """Serialize rows into ``parcel`` values, each a compressed Arrow batch from one ``group``."""
    max_rows = MAX_ROWS_PER_BATCH
    max_bytes = MAX_BYTES_PER_BATCH

    def serialize_by_group(batches):
        batch = pa.concat_batches(batches)
        groups = batch["group"].to_numpy()
        batch = batch.drop_columns("group")
        order = np.argsort(groups, kind="stable")
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for indices in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write(batch.take(indices))
            yield pa.record_batch(
                {"group": groups[indices[:1]], "parcel": [bytes(sink.getvalue())]}
            )

    def serialize_partition(batches):
        buffer, n_rows, n_bytes = [], 0, 0
        for batch in batches:
            buffer.append(batch)
            n_rows = n_rows + len(batch)
            n_bytes = n_bytes + batch.nbytes
            if n_rows >= max_rows or n_bytes >= max_bytes:
                yield from serialize_by_group(buffer)
                buffer, n_rows, n_bytes = [], 0, 0
        if n_rows:
            yield from serialize_by_group(buffer)

    return rows.mapInArrow(serialize_partition, "group int, parcel binary")
