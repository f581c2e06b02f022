"""Keys, dependencies and references that hold in tables, found instead of declared."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Columns = tuple[str, ...]
#: Rows that are tried first.  They can only rule out sets of columns, never confirm one.
TRIED = 20_000
#: One in so many groups of rows is then looked at whole.
PART = 64


def _members(df: DataFrame, columns: Sequence[str], sets: Sequence[Columns], part: int = 1) -> DataFrame:
    """Hashes of all columns, once for each set with the ``member`` of the set that the row belongs to.

    With ``part``, only one in so many members is kept, each with all its rows.
    """
    hashed = df.select(*[F.xxhash64(F.col(c).isNull(), c).alias(f"h{i}") for i, c in enumerate(columns)])
    at = {c: f"h{i}" for i, c in enumerate(columns)}
    # Two hashes of 64 bits tell the values of a set apart in tables of any size.
    members = F.array(*[F.struct(F.lit(i).alias("set"), F.xxhash64(F.lit(0), *[at[c] for c in s]).alias("a"), F.xxhash64(F.lit(1), *[at[c] for c in s]).alias("b"))
                        for i, s in enumerate(sets)])
    if part > 1:
        members = F.filter(members, lambda m: m["a"] % part == 0)
    return hashed.select(*hashed.columns, F.explode(members).alias("member"))


def _groups_of(df: DataFrame, columns: Sequence[str], sets: Sequence[Columns], part: int = 1) -> dict[Columns, tuple[bool, set[str]]]:
    """Per set of columns: whether no two rows are alike in it, and the columns in which rows alike in it are alike."""
    if not sets:
        return {}
    hashes = [f"h{i}" for i in range(len(columns))]
    alike = _members(df, columns, sets, part).groupBy("member").agg(F.count("*").alias("n"), *[(F.min(h) == F.max(h)).alias(h) for h in hashes])
    found = alike.groupBy("member.set").agg((F.max("n") == 1).alias("unique"), *[F.bool_and(h).alias(h) for h in hashes]).collect()
    result = {sets[r["set"]]: (r["unique"], {c for c, h in zip(columns, hashes) if r[h]} - set(sets[r["set"]])) for r in found}
    # A set without a member in this part is not ruled out.
    return result if part == 1 else {s: result.get(s, (True, set(columns) - set(s))) for s in sets}


def _unique(df: DataFrame, columns: Sequence[str], sets: Sequence[Columns]) -> set[Columns]:
    """The sets in which no two rows are alike."""
    if not sets:
        return set()
    rows = _members(df, columns, sets).groupBy("member").count().groupBy("member.set").agg(F.max("count").alias("most")).collect()
    return {sets[r["set"]] for r in rows if r["most"] == 1}


def keys_and_dependencies(df: DataFrame, most: int = 2) -> tuple[list[Columns], list[tuple[Columns, str]]]:
    """The smallest keys and dependencies (columns, dependent column) with at most ``most`` columns; nulls are alike.

    Sets grow by a column at a time.  Those that extend a key are left out, and
    those that some rows already rule out are not tried on the whole table.
    Most others fall once a part of their groups is looked at with all rows, so
    few sets besides those that hold make the whole table move.
    """
    columns = sorted(df.columns)
    if not columns:
        return [], []
    has_null = df.agg(F.count("*").alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first().asDict()
    # A limit leaves one partition; many sets of columns are tried on each of its rows.
    rows, some = has_null.pop("__rows"), df.limit(TRIED).repartition(16)
    keys, dependencies, settled = [], [], {}
    for size in range(most + 1):
        sets = [s for s in combinations(columns, size) if not any(set(k) <= set(s) for k in keys)]

        def known(s: Columns) -> set[str]:
            """What smaller parts of the set determine."""
            return set().union(*(settled.get(part, set()) for n in range(size) for part in combinations(s, n)))

        def still_open(found: dict[Columns, tuple[bool, set[str]]]) -> dict[Columns, tuple[bool, set[str]]]:
            return {s: (unique, alike) for s, (unique, alike) in found.items() if unique or alike - known(s)}

        found = still_open(_groups_of(some, columns, sets))
        if rows > TRIED:
            found = still_open(_groups_of(df, columns, list(found), PART))
            # Unique sets have as many groups as rows; these are only counted.
            unique = _unique(df, columns, [s for s, (may_be, _) in found.items() if may_be])
            found = {s: (True, set(columns) - set(s)) for s in unique} | _groups_of(df, columns, [s for s in found if s not in unique])
        for s, (unique, alike) in sorted(found.items()):
            if unique and not any(has_null[c] for c in s):
                keys.append(s)
            else:
                dependencies += [(s, c) for c in sorted(alike - known(s))]
                settled[s] = alike
    return keys, dependencies


def _ranges(tables: Mapping[str, DataFrame], each: Sequence[tuple[str, str, str]]) -> list[tuple]:
    """Smallest and greatest value of each column; texts as bytes."""
    found = {}
    for name, df in tables.items():
        own = {i: _ordered(kind, c) for i, (kind, table, c) in enumerate(each) if table == name}
        if own:
            row = df.agg(*[f(value).alias(f"{side}{i}") for i, value in own.items() for side, f in (("low", F.min), ("high", F.max))]).first()
            found |= {i: (row[f"low{i}"], row[f"high{i}"]) for i in own}
    return [found[i] for i in range(len(each))]


def _ordered(kind: str, column: str) -> Column:
    return F.col(column).cast("binary") if kind == "string" else F.col(column)


def compared_values(tables: Mapping[str, DataFrame], each: Sequence[tuple[str, str, str]], ranges: Sequence[tuple], pairs: set[tuple[int, int]]) -> DataFrame:
    """The values that decide which columns lie in others (``pairs`` of column and possible holder), with a bit for each column in them.

    Of a column that can lie in no other, those are the values in the ranges of the columns it may hold.
    """
    inner, used, values = {i for i, _ in pairs}, sorted({i for pair in pairs for i in pair}), []
    for place, i in enumerate(used):
        kind, name, c = each[i]
        held = [ranges[one] for one, other in pairs if other == i]
        bits = [F.lit(1 << place % 63 if word == place // 63 else 0).cast("bigint").alias(f"in{word}") for word in range(len(used) // 63 + 1)]
        wanted = F.col(c).isNotNull() if i in inner else _ordered(kind, c).between(
            *[F.lit(bytes(x) if kind == "string" else x) for x in (min(low for low, _ in held), max(high for _, high in held))])
        values.append(tables[name].where(wanted).select(F.lit(kind).alias("kind"), F.col(c).cast("string").alias("value"), *bits))
    words = [c for c in values[0].columns if c.startswith("in")]
    return reduce(DataFrame.unionByName, values).groupBy("kind", "value").agg(*[F.bit_or(w).alias(w) for w in words])


def inclusions(tables: Mapping[str, DataFrame], types: Sequence[str] = ("bigint", "string")) -> list[tuple[str, str, str, str]]:
    """Columns all of whose values occur in another one of the same type: table, column, other table, other column.

    A column can only lie in one whose range holds its own.  The values of such
    columns are grouped once, and what counts is which columns share a value.
    """
    each = [(kind, name, c) for name, df in tables.items() for c, kind in df.dtypes if kind in types]
    ranges = _ranges(tables, each)
    pairs = {(i, j) for i, (low, high) in enumerate(ranges) for j, (least, greatest) in enumerate(ranges)
             if i != j and each[i][0] == each[j][0] and None not in (low, least) and least <= low and high <= greatest}
    if not pairs:
        return []
    used, shared = sorted({i for pair in pairs for i in pair}), compared_values(tables, each, ranges, pairs)
    shared = shared.groupBy(*[c for c in shared.columns if c.startswith("in")]).count()
    columns = F.array_compact(F.array(*[F.when(F.col(f"in{place // 63}").bitwiseAND(F.lit(1 << place % 63)) != 0, F.lit(i)) for place, i in enumerate(used)]))
    sizes = shared.select("count", columns.alias("columns")).select("columns", "count", F.explode("columns").alias("one"))
    both = {(r["one"], r["other"]): r["n"] for r in sizes.select("one", "count", F.explode("columns").alias("other")).groupBy("one", "other").agg(F.sum("count").alias("n")).collect()}
    return sorted((*each[i][1:], *each[j][1:]) for i, j in pairs if both.get((i, j)) == both[i, i])


def rules_frame(tables: Mapping[str, DataFrame], materialize: Callable[[DataFrame, str], DataFrame], most: int = 2) -> DataFrame:
    """One row per rule of the tables: ``rule`` (key, dependency or inclusion), its columns and what they determine or refer to."""
    rows = [("inclusion", name, c, other, target) for name, c, other, target in inclusions(tables)]
    for name, df in tables.items():
        exact = materialize(df.select(*[c for c, kind in df.dtypes if kind not in ("double", "float")]), f"rules_of_{name}")
        keys, dependencies = keys_and_dependencies(exact, most)
        rows += [("key", name, ",".join(k), None, None) for k in keys]
        rows += [("dependency", name, ",".join(s), name, c) for s, c in dependencies]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(rows, "rule string, table_name string, columns string, target_table string, target_column string")
