"""Encode impressions into sparse feature entries.

Every lookup is a left equi-join of the impressions against the long-form lookup tables, so
Catalyst plans it.  A one-hot group and the rate group of the same key share one join, which brings
both the index and the rate.  The lookup files whose measured bytes fit ``broadcast_max_bytes``
(in total) form one shared table keyed by ``file<SOH>key``; every group joins that same table,
so one broadcast serves the whole encoding and the impressions never shuffle.  A lookup larger
than that (video x creative grows with the data) is left to the planner, which sort-merge joins it and
lets adaptive execution split skewed keys.  Several such lookups share one join: only the keys are
shuffled, not the impressions once per lookup.  Multi-hot groups with a bounded key count (the ad taxonomy has at most three
values) join once per position; free-length tag lists use an in-expression map when their
vocabulary is small (checked against ``map_max_keys``), else explode, join and regroup by line.

Per group the encoder adds ``slot_<gid>`` (1-based slot within the group; an array for multi-hot
groups), ``value_<gid>`` for rate groups and ``miss_<gid>`` (the lookup found nothing).  The
entries array concatenates the groups in layout order, so global indices come out unique and
ascending without a sort.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrate.functions import keys as K
from viewrate.functions.text import jvm_double_text
from viewrate.operators import groups as G
from viewrate.operators import lookups as L
from viewrate.operators.layout import HOUR_SLOTS, GroupRange, Layout
from viewrate.operators.parse import LINE_KEY
from viewrate.operators.settings import ProfileSettings
from viewrate.session import work_root

#: The driver builds a broadcast table and holds it about three times over meanwhile; each of some thirty
#: joins of a task counts it as its memory.
BROADCAST_MAX_BYTES = 32 << 20
MAP_MAX_KEYS = 512

ENTRY_TYPE = "array<struct<index:int,value:double>>"


@dataclass
class LookupSet:
    """Vocabulary and rate tables in long form, persisted once per job, with keys per file and
    bytes per key table (see ``groups.key_table``)."""
    vocabulary: DataFrame
    rates: DataFrame
    vocab_sizes: dict[str, int]
    table_bytes: dict[str, int]
    _shared: dict[int, tuple[DataFrame, frozenset[str]]] = field(default_factory=dict)

    @classmethod
    def from_lines(cls, lookup_lines: DataFrame, validate: bool = True) -> "LookupSet":
        return cls.from_tables(L.read_vocabulary(lookup_lines), L.read_rate_table(lookup_lines), validate)

    @classmethod
    def from_tables(cls, vocabulary: DataFrame, rates: DataFrame, validate: bool = True) -> "LookupSet":
        """From ``file, key, local_index`` and ``file, key, rate``; keys match exactly."""
        vocabulary = vocabulary.select("file", "key", "local_index").persist(StorageLevel.MEMORY_AND_DISK)
        rates = rates.select("file", "key", "rate").persist(StorageLevel.MEMORY_AND_DISK)
        vocab_sizes, file_bytes = L.checked_sizes(vocabulary, rates, validate)
        table_bytes: dict[str, int] = {}
        for file, size in file_bytes.items():
            table_bytes[G.key_table(file)] = table_bytes.get(G.key_table(file), 0) + size
        return cls(vocabulary, rates, vocab_sizes, table_bytes)

    def vocab_size(self, file: str) -> int:
        return self.vocab_sizes.get(file, 0)

    def key_tables(self, tables: list[str]) -> DataFrame:
        """``table, key, local_index, rate`` of the named key tables, one row per key."""
        table = F.when(L.is_rate_file(F.col("file")), F.regexp_replace("file", r"VTR\.conf$", ".conf")).otherwise(F.col("file"))
        both = self.vocabulary.unionByName(self.rates, allowMissingColumns=True).withColumn("table", table)
        return (both.where(F.col("table").isin(tables)).groupBy("table", "key")
                .agg(F.max("local_index").alias("local_index"), F.max("rate").alias("rate")))

    def shared(self, max_bytes: int) -> tuple[DataFrame, frozenset[str]]:
        """One broadcastable table of the smallest key tables, up to ``max_bytes`` in total, keyed by
        ``table<SOH>key``, and the names of those it holds.  All groups join this one table, so a
        single broadcast serves the whole encoding."""
        if max_bytes not in self._shared:
            small, total = [], 0
            for table, size in sorted(self.table_bytes.items(), key=lambda t: t[1]):
                total += size
                if total <= max_bytes:
                    small.append(table)
            # Checkpointed rather than cached: every join then scans the same saved RDD, so
            # adaptive execution reuses one broadcast stage for all of them.
            work_root(self.vocabulary.sparkSession)
            table = (self.key_tables(small)
                     .select(shared_key(F.col("table"), F.col("key")).alias("fk"), "local_index", "rate")
                     .checkpoint(eager=True))
            self._shared[max_bytes] = (table, frozenset(small))
        return self._shared[max_bytes]

    def unpersist(self) -> None:
        self.vocabulary.unpersist()
        self.rates.unpersist()


def shared_key(table: Column, key: Column) -> Column:
    return F.concat(table, F.lit("\u0001"), key)


@dataclass(frozen=True)
class CustomGroup:
    """A user-defined feature group appended after the built-in ones.

    ``slots`` builds, from an impressions frame, an ``array<struct<slot:int,value:double>>`` with
    1-based slots within ``width``.  Any column expression works, including a pandas UDF.
    """
    group_id: str
    width: int
    slots: Callable[[], Column]


@dataclass(frozen=True)
class EncodeOptions:
    broadcast_max_bytes: int = BROADCAST_MAX_BYTES
    map_max_keys: int = MAP_MAX_KEYS
    #: Take the rates of rate groups from the impressions' own ``rate_<group>`` columns.
    own_rates: bool = False


def add_key_columns(impressions: DataFrame, length_step: int) -> DataFrame:
    """The shared derived keys: UTC hour of day (and its text) and the creative-length key."""
    return impressions.withColumns({
        "hour": K.hour_of_day(F.col("ts_ms")),
        "hour_text": K.hour_of_day(F.col("ts_ms")).cast("string"),
        "length_key": K.length_key(F.col("creative_length"), length_step),
    })


def _vocab(lookups: LookupSet, file: str) -> DataFrame:
    return lookups.vocabulary.where(F.col("file") == file)


@dataclass
class _Plan:
    """What encoding a set of groups needs: columns computed up front (lookup keys, key arrays,
    in-expression map lookups), joins from a key column to its key table, the looked-up values,
    regroups for large free-length multi-hot groups, and the output columns computed last."""
    columns: dict[str, Column] = field(default_factory=dict)
    joins: dict[str, str] = field(default_factory=dict)
    values: set[tuple[str, str]] = field(default_factory=set)
    regroups: list[tuple[str, str]] = field(default_factory=list)
    finals: dict[str, Column] = field(default_factory=dict)

    def lookup(self, name: str, key: Column, file: str, value: str) -> Column:
        """The ``value`` (``local_index`` or ``rate``) of ``key``; lookups of one ``name`` share a join."""
        self.columns.setdefault(name, key)
        self.joins[name] = G.key_table(file)
        self.values.add((name, value))
        return F.col(_value_column(name, value))


def _value_column(name: str, value: str) -> str:
    return f"{name}_{value}"


def _map_lookup(keys: Column, lookups: LookupSet, file: str) -> Column:
    """Local indices of ``keys`` through an in-expression map of a small vocabulary."""
    rows = _vocab(lookups, file).select("key", "local_index").collect()
    text = json.dumps({r["key"]: int(r["local_index"]) for r in rows})
    # One JSON constant that Catalyst folds into a map literal once.
    mapping = F.from_json(F.lit(text), "map<string,int>")
    return F.filter(F.transform(keys, lambda k: mapping[k]), lambda x: x.isNotNull())


def _join_name(g: G.Group) -> str:
    """One-hot and rate groups of one key table look up the same key."""
    return "_j_" + G.key_table(g.lookup_file).removesuffix(".conf")


def _plan_group(plan: _Plan, g: G.Group, lookups: LookupSet, settings: ProfileSettings,
                opts: EncodeOptions) -> None:
    gid = g.group_id
    if g.kind == G.HOUR:
        plan.finals.update({f"slot_{gid}": F.col("hour") + 1, f"miss_{gid}": F.lit(False)})
    elif g.kind == G.ONEHOT:
        v = lookups.vocab_size(g.lookup_file)
        index = plan.lookup(_join_name(g), g.key(), g.lookup_file, "local_index")
        plan.finals.update({f"slot_{gid}": F.coalesce(index, F.lit(v + 1)), f"miss_{gid}": index.isNull()})
    elif g.kind == G.RATE:
        if opts.own_rates:
            plan.columns[f"_o_{gid}"] = F.col(f"rate_{gid}")
            rate = F.col(f"_o_{gid}")
        else:
            rate = plan.lookup(_join_name(g), g.key(), g.lookup_file, "rate")
        if settings.rate_buckets > 1:
            slot, value = K.rate_slot(rate, settings.rate_width, settings.rate_buckets), F.lit(1.0)
        else:
            slot, value = F.lit(1), F.coalesce(rate, F.lit(0.0))
        plan.finals.update({f"slot_{gid}": slot, f"value_{gid}": value, f"miss_{gid}": rate.isNull()})
    else:
        v = lookups.vocab_size(g.lookup_file)
        if g.max_keys is not None:
            # Bounded key count: one equi-join per position; each probe is a hash lookup.
            keys = g.key()
            indices = [plan.lookup(f"_j_{gid}_{p}", F.get(keys, p), g.lookup_file, "local_index")
                       for p in range(g.max_keys)]
            found = F.filter(F.array(*indices), lambda x: x.isNotNull())
        elif v <= opts.map_max_keys:
            # Small vocabulary (size checked): an in-expression map, no join and no regroup.
            c = f"_m_{gid}"
            plan.columns[c] = _map_lookup(g.key(), lookups, g.lookup_file)
            found = F.col(c)
        else:
            # Large vocabulary with free-length key lists: explode, join, regroup by line.
            c = f"_r_{gid}"
            plan.columns[c] = g.key()
            plan.regroups.append((c, g.lookup_file))
            found = F.coalesce(F.col(c), F.array().cast("array<int>"))
        found = F.array_sort(F.array_distinct(found))
        empty = F.size(found) == 0
        plan.finals.update({f"slot_{gid}": F.when(empty, F.array(F.lit(v + 1))).otherwise(found),
                            f"miss_{gid}": empty})


def _lookup_side(name: str, table: str, lookups: LookupSet, opts: EncodeOptions) -> tuple[DataFrame, Column]:
    """The right side and join condition for looking the key column ``name`` up in ``table``.

    Small tables go through the shared broadcast table (one broadcast for all groups); one too
    large to broadcast is joined on its own and left to the planner.
    """
    alias = f"_lk{name}"
    shared, members = lookups.shared(opts.broadcast_max_bytes)
    if table in members:
        return F.broadcast(shared).alias(alias), shared_key(F.lit(table), F.col(name)) == F.col(f"{alias}.fk")
    # Lines without a key get one of their own that no table holds, so they don't meet in one partition.
    key = F.coalesce(F.col(name), F.concat_ws("\u0001", F.lit(""), *LINE_KEY))
    return lookups.key_tables([table]).alias(alias), key == F.col(f"{alias}.key")


def _look_up_together(keyed: DataFrame, joins: dict[str, str], values: list[tuple[str, str]], lookups: LookupSet,
                      row_key: list[str]) -> DataFrame:
    """``row_key`` and the looked-up ``values`` of the key columns in ``joins``, for rows that find any: one
    join with all of their tables by table and key."""
    asked = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(table).alias("table"), F.col(name).alias("key"))
                      for name, table in joins.items()])
    found = (keyed.select(*row_key, F.inline(asked)).where("key IS NOT NULL")
             .join(lookups.key_tables(sorted(set(joins.values()))), ["table", "key"]))
    return found.groupBy(*row_key).agg(*[F.max(F.when(F.col("name") == name, F.col(value))).alias(_value_column(name, value))
                                         for name, value in values])


def _regroup(df: DataFrame, column: str, lookups: LookupSet, file: str, opts: EncodeOptions) -> DataFrame:
    """Replace the key array in ``column`` by the distinct local indices found for it."""
    vocab = _vocab(lookups, file).select("key", "local_index")
    small = lookups.table_bytes.get(G.key_table(file), 0) <= opts.broadcast_max_bytes
    right = F.broadcast(vocab) if small else vocab
    matched = (df.select(*LINE_KEY, F.explode(F.col(column)).alias("key"))
               .join(right, "key")
               .groupBy(*LINE_KEY).agg(F.collect_set("local_index").alias(column)))
    return df.drop(column).join(matched, LINE_KEY, "left")


def encode_groups(impressions: DataFrame, group_ids: list[str], settings: ProfileSettings,
                  lookups: LookupSet, opts: EncodeOptions = EncodeOptions(),
                  keep: list[str] | None = None,
                  extra_columns: dict[str, Column] | None = None,
                  row_key: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default: all input columns) plus ``slot_<gid>``, ``miss_<gid>`` and, for
    rate groups, ``value_<gid>`` per group, plus ``extra_columns`` computed from the input.
    ``row_key`` names a row (default: the line key); only copies of a row may share it.

    Keys are computed in one projection and the impression columns no longer needed are dropped
    before the joins, so the joined rows stay narrow enough for whole-stage code generation.
    """
    keep = list(dict.fromkeys([*LINE_KEY, *(keep if keep is not None else impressions.columns)]))
    plan = _Plan()
    for gid in group_ids:
        _plan_group(plan, G.GROUPS_BY_ID[gid], lookups, settings, opts)
    extra = dict(extra_columns or {})
    keyed = add_key_columns(impressions, settings.length_step)
    narrow = keyed.select(*keep, "hour", *[e.alias(n) for n, e in {**plan.columns, **extra}.items()])
    # The joins are chained without projections in between (each DataFrame step is analysed
    # on its own, so fewer steps plan faster); every lookup side is read through its alias.
    passthrough = [F.col(c) for c in narrow.columns if c not in plan.joins]
    large = {name: table for name, table in plan.joins.items() if table not in lookups.shared(opts.broadcast_max_bytes)[1]}
    together = large if len(large) > 1 else {}
    joined = narrow
    for name, table in plan.joins.items():
        if name not in together:
            right, cond = _lookup_side(name, table, lookups, opts)
            joined = joined.join(right, cond, "left")
    single = joined.select(*passthrough, *[F.col(f"_lk{name}.{value}").alias(_value_column(name, value))
                                           for name, value in sorted(plan.values) if name not in together])
    if together:
        row_key = row_key or LINE_KEY
        values = [v for v in sorted(plan.values) if v[0] in together]
        single = single.join(_look_up_together(narrow, together, values, lookups, row_key), row_key, "left")
    narrow = single
    for column, file in plan.regroups:
        narrow = _regroup(narrow, column, lookups, file, opts)
    return narrow.select(*keep, *[e.alias(n) for n, e in plan.finals.items()], *extra)


def _group_entries(r: GroupRange) -> Column:
    g = G.GROUPS_BY_ID[r.group_id]
    base = r.first_index - 1
    slot = F.col(f"slot_{r.group_id}")
    if g.kind == G.MULTIHOT:
        return F.transform(slot, lambda s: F.struct((s + base).cast("int").alias("index"),
                                                    F.lit(1.0).alias("value")))
    value = F.col(f"value_{r.group_id}") if g.kind == G.RATE else F.lit(1.0)
    return F.array(F.struct((slot + base).cast("int").alias("index"), value.cast("double").alias("value")))


def _custom_entries(c: CustomGroup, first_index: int) -> Column:
    base = first_index - 1
    return F.transform(
        F.coalesce(c.slots(), F.array().cast("array<struct<slot:int,value:double>>")),
        lambda e: F.struct((e["slot"] + base).cast("int").alias("index"),
                           e["value"].cast("double").alias("value")))


def encode(impressions: DataFrame, settings: ProfileSettings, layout: Layout, lookups: LookupSet,
           keep: list[str] | None = None, custom: tuple[CustomGroup, ...] = (),
           opts: EncodeOptions = EncodeOptions(), row_key: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus ``entries``: every enabled group's entries at global indices."""
    keep = keep if keep is not None else [*LINE_KEY, "label"]
    extra, first = {}, layout.dimension + 1
    for c in custom:
        extra[f"_custom_{c.group_id}"] = _custom_entries(c, first)
        first += c.width
    df = encode_groups(impressions, [r.group_id for r in layout.ranges], settings, lookups, opts,
                       keep=keep, extra_columns=extra, row_key=row_key)
    parts = [_group_entries(r) for r in layout.ranges] + [F.col(name) for name in extra]
    entries = F.concat(*parts) if parts else F.array().cast(ENTRY_TYPE)
    return df.select(*keep, entries.cast(ENTRY_TYPE).alias("entries"))


def encoded_dimension(layout: Layout, custom: tuple[CustomGroup, ...] = ()) -> int:
    return layout.dimension + sum(c.width for c in custom)


def sample_text(label: Column, entries: Column) -> Column:
    """A sparse sample line: label, then `` index:value`` per entry, numbers as JVM doubles."""
    items = F.transform(entries, lambda e: F.concat(F.lit(" "), e["index"].cast("string"), F.lit(":"),
                                                    jvm_double_text(e["value"])))
    return F.concat(jvm_double_text(label), F.array_join(items, ""))


def single_group_layout(group_id: str, lookups: LookupSet, settings: ProfileSettings) -> Layout:
    """The layout of one group standing alone: its slots are its global indices."""
    g = G.GROUPS_BY_ID[group_id]
    if g.kind == G.HOUR:
        width = HOUR_SLOTS
    elif g.kind == G.RATE:
        width = settings.rate_buckets if settings.rate_buckets > 1 else 1
    else:
        width = lookups.vocab_size(g.lookup_file) + 1
    return Layout(settings.profile, (GroupRange(group_id, 1, width),), width)


@dataclass
class EncodedTable:
    """Encoded samples and what produced them."""
    samples: DataFrame
    layout: Layout
    settings: ProfileSettings
    custom: tuple[CustomGroup, ...] = field(default_factory=tuple)

    @property
    def dimension(self) -> int:
        return encoded_dimension(self.layout, self.custom)
