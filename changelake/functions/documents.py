"""Flattening of JSON documents of unknown shape into leaf values.

A document (a VARIANT column) becomes an array of ``struct<path, value>``
leaves: object keys and zero-based list positions are joined by '_' from the
root; strings, numbers, booleans and JSON nulls are leaves; empty objects and
lists give no leaf.  :func:`leaves` keeps the values as VARIANT;
:func:`text_leaves` gives them as text and costs a small part of that, so the
jobs over whole streams use it.  Both work row by row, with no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.names import normalize_name

#: Levels expanded for every document.  One that still holds containers is
#: expanded further, as deep as the brackets in its own text allow.
USUAL_DEPTH = 16

_MAP = "map<string,variant>"
_ARR = "array<variant>"

#: The before-image of a change record, left out of lake rows.
OLD_IMAGE = ("dynamodb", "OldImage")


def sql_string(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _skip_clause(exclude) -> str:
    """SQL predicate on (e, kv) that keeps every child not excluded."""
    if not exclude:
        return "true"
    parts = []
    for path in exclude:
        *parent, key = path
        cond = f"e.d = {len(parent)} AND kv.key = {sql_string(key)}"
        if parent:
            cond += f" AND e.p = {sql_string('_'.join(parent))}"
        parts.append(f"({cond})")
    return "NOT (" + " OR ".join(parts) + ")"


def leaves(doc_col: str, exclude=(), prefix: str | None = None) -> Column:
    """``array<struct<path string, value variant>>`` of a document's leaves.

    ``doc_col`` names a VARIANT column.  ``exclude`` lists raw key paths from
    the root whose subtrees are skipped, e.g. ``[OLD_IMAGE]``.  ``prefix``
    is put in front of every path.
    """
    skip = _skip_clause(exclude)
    root_path = "CAST(NULL AS STRING)" if prefix is None else sql_string(prefix)
    # e: p = path, v = value, d = depth, c = 1 while it may be a container
    # Each cast is bound to a lambda variable so it is evaluated once.
    step = f"""
    flatten(transform(acc, e ->
      CASE
        WHEN e.c = 0 THEN array(e)
        ELSE transform(array(try_cast(e.v AS {_MAP})), m ->
          CASE
            WHEN m IS NOT NULL THEN
              transform(filter(map_entries(m), kv -> {skip}),
                kv -> named_struct('p', concat_ws('_', e.p, kv.key), 'v', kv.value,
                                   'd', e.d + 1, 'c', 1))
            ELSE transform(array(try_cast(e.v AS {_ARR})), a ->
              CASE
                WHEN a IS NOT NULL THEN
                  transform(a, (x, i) -> named_struct('p', concat_ws('_', e.p, CAST(i AS STRING)),
                                                      'v', x, 'd', e.d + 1, 'c', 1))
                ELSE array(named_struct('p', e.p, 'v', e.v, 'd', e.d, 'c', 0))
              END)[0]
          END)[0]
      END))
    """
    doc = f"`{doc_col}`"
    init = f"array(named_struct('p', {root_path}, 'v', {doc}, 'd', 0, 'c', 1))"
    # Levels after the last container leave the leaves as they are.
    levels = lambda count, start: (f"aggregate(sequence(0, {count}), {start}, "
                                   f"(acc, lvl) -> IF(exists(acc, e -> e.c = 1), {step}, acc))")
    brackets = f"length(regexp_replace(to_json({doc}), '[^\\\\[{{]', ''))"
    sql = (f"CASE WHEN {doc} IS NULL THEN NULL ELSE transform(transform(array({levels(USUAL_DEPTH, init)}), "
           f"r -> IF(exists(r, e -> e.c = 1), {levels(brackets, 'r')}, r)), "
           f"r -> transform(r, e -> named_struct('path', e.p, 'value', e.v)))[0] END")
    return F.expr(sql)


#: Leaves handed back by a Python worker at once.  Wide documents have
#: thousands, so the memory of a worker follows this number, not the rows.
LEAVES_AT_ONCE = 100_000


class _Path(dict):
    """A path with its lake name, and the paths one step further by key or position.
    Documents of one kind share their paths, so each is named once."""

    def __init__(self, path: str | None):
        # A lone surrogate has no UTF-8 form.
        self.path = path if path is None else path.encode("utf-8", "replace").decode()
        self.name = path if path is None else normalize_name(self.path)

    def __missing__(self, key: str | int) -> _Path:
        self[key] = child = _Path(f"{key}" if self.path is None else f"{self.path}_{key}")
        return child


_JSON = json.JSONDecoder(parse_int=str, parse_float=str)


def _text_leaves(document: str, exclude: Sequence[Sequence[str]], start: _Path) -> list[tuple[_Path, str | None]]:
    """Path and text of every leaf of a JSON document."""
    root, _ = _JSON.raw_decode(document.lstrip(" \t\n\r"))
    for *parents, key in exclude:
        parent = root
        for name in parents:
            parent = parent.get(name) if isinstance(parent, dict) else None
        if isinstance(parent, dict):
            parent.pop(key, None)
    found, out = [(start, root)], []
    for path, value in found:
        if isinstance(value, dict):
            found += [(path[key], child) for key, child in value.items()]
        elif isinstance(value, list):
            found += [(path[i], child) for i, child in enumerate(value)]
        elif isinstance(value, bool):
            out.append((path, "true" if value else "false"))
        else:
            out.append((path, value))
    return out


def _one_per_name(leaves: list[tuple[_Path, str | None]]) -> list[tuple[_Path, str | None]]:
    """The leaves that :func:`named_leaves` keeps."""
    kept: dict[str | None, tuple[_Path, str | None]] = {}
    order = lambda leaf: (leaf[0].path, leaf[1] is not None, leaf[1])
    for leaf in leaves:
        other = kept.setdefault(leaf[0].name, leaf)
        if other is not leaf and order(leaf) < order(other):
            kept[leaf[0].name] = leaf
    return list(kept.values())


def text_leaves(doc_col: str, exclude=(), prefix: str | None = None) -> Column:
    """``array<struct<name, path, value>>`` of a document's leaves as texts, in
    no certain order: strings unchanged, numbers and booleans as JSON text, NULL
    for JSON null.  ``name`` is the lake name of the path.  The arguments are
    those of :func:`leaves`."""
    @F.arrow_udf("array<struct<name: string, path: string, value: string>>")
    def flatten(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for documents in batches:
            start = _Path(prefix)
            starts, paths, values = [], [], []

            def lists() -> pa.Array:
                fields = [pa.array(texts, pa.string())
                          for texts in ([p.name for p in paths], [p.path for p in paths], values)]
                return pa.ListArray.from_arrays(pa.array([*starts, len(paths)], pa.int32()),
                                                pa.StructArray.from_arrays(fields, ["name", "path", "value"]))

            for document in documents:
                document = document.as_py()
                # A list that starts nowhere is NULL.
                starts.append(None if document is None else len(paths))
                for path, value in _text_leaves(document, exclude, start) if document is not None else ():
                    paths.append(path)
                    values.append(value)
                if len(paths) >= LEAVES_AT_ONCE:
                    yield lists()
                    starts, paths, values = [], [], []
            if starts:
                yield lists()

    return flatten(F.to_json(F.col(f"`{doc_col}`")))


def distinct_leaves(documents: DataFrame, exclude=()) -> DataFrame:
    """What leaves occur in JSON texts: ``kind, name, path, filled, kept``, each
    combination once.

    ``documents`` has the columns ``kind`` and ``document``.  ``filled`` tells
    leaves with a value from JSON nulls, ``kept`` those that :func:`named_leaves`
    keeps in their document.  Documents without leaves give a row without a path.
    Workers hand on each combination once per batch, so
    what is shuffled follows the number of paths, not of documents.
    """
    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, found = _Path(None), {}
            for kind, document in zip(batch["kind"].to_pylist(), batch["document"]):
                leaves = _text_leaves(document.as_py(), exclude, start)
                kept = _one_per_name(leaves)
                seen = found.setdefault(kind, set())
                if not leaves:
                    seen.add((None, None, False, False))
                seen.update([(p.name, p.path, v is not None, True) for p, v in kept])
                if len(kept) < len(leaves):
                    own = {id(leaf) for leaf in kept}
                    seen.update([(leaf[0].name, leaf[0].path, leaf[1] is not None, False)
                                 for leaf in leaves if id(leaf) not in own])
            rows = [(kind, *leaf) for kind, seen in found.items() for leaf in seen]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in rows], pa.string() if i < 3 else pa.bool_()) for i in range(5)],
                ["kind", "name", "path", "filled", "kept"])

    return documents.select("kind", "document").mapInArrow(
        survey, "kind string, name string, path string, filled boolean, kept boolean").distinct()


def named_leaves(leaves_col) -> Column:
    """Text leaves, one per name: when raw paths collide after normalisation
    the path that sorts first (binary order) wins.  Sorted by name."""
    c = F.col(leaves_col) if isinstance(leaves_col, str) else leaves_col
    # Bind the sorted array to a lambda variable so it is computed once; the
    # filter then compares each element with its predecessor in O(1).
    return F.transform(
        F.array(F.array_sort(c)),
        lambda s: F.filter(s, lambda e, i: (i == 0) | (s[i - 1]["name"] != e["name"])))[0]
