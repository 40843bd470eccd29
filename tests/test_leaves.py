"""Flattened leaves as the input of later steps."""

from pyspark.sql import functions as F

from changelake.functions import documents
from changelake.plans.landing import flatten_records, type_of


def test_exploded_leaves_are_computed_once(spark, capsys):
    docs = spark.createDataFrame([('{"a": [1, {"b": 2}]}',)], "t string").select(F.parse_json("t").alias("payload"))
    leaf = flatten_records(docs).select(F.explode("leaves").alias("leaf")).where("leaf.value IS NOT NULL")
    leaf.explain()
    assert capsys.readouterr().out.count("array_sort(") == 1
    assert sorted((r.leaf.name, r.leaf.value) for r in leaf.collect()) == [("a_0", "1"), ("a_1_b", "2")]


def test_wide_documents_leave_the_worker_in_parts(spark, monkeypatch):
    # The function takes the lower limit with it to the workers.
    monkeypatch.setattr(documents, "LEAVES_AT_ONCE", 5)
    texts = ['{"a": 12.50, "bC": [true, null, {"d": "x"}]}', None, "{}", '{"b_c": 1, "bC": "2", "b-_c": "3"}'] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, t string").coalesce(1)
    named = documents.named_leaves(documents.text_leaves("doc"))
    rows = docs.select("i", F.try_parse_json("t").alias("doc")).select("i", named.alias("leaves")).orderBy("i").collect()
    got = [r.leaves and [(e.name, e.path, e.value) for e in r.leaves] for r in rows]
    assert got == [[("a", "a", "12.5"), ("b_c_0", "bC_0", "true"), ("b_c_1", "bC_1", None), ("b_c_2_d", "bC_2_d", "x")],
                   None, [], [("b_c", "b-_c", "3")]] * 3


def test_documents_flatten_without_a_pass_per_level(spark):
    docs = spark.createDataFrame([('{"a": 1}',)], "t string").select(F.parse_json("t").alias("payload"))
    plan = flatten_records(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "sequence(0" not in plan and "aggregate(" not in plan


def test_types_of_wide_tables_are_looked_up_in_hash_sets(spark, capsys):
    types = {f"c{n}": ("int", "string", "double")[n % 3] for n in range(60)}
    names = spark.createDataFrame([("c3",), ("c4",), ("c5",), ("other",)], "name string")
    typed = names.select("name", type_of(F.col("name"), types).alias("type"))
    typed.explain()
    assert " INSET " in capsys.readouterr().out
    assert dict(map(tuple, typed.collect())) == {"c3": "int", "c4": "string", "c5": "double", "other": "string"}
