"""Documents as tables. All documents are made up for the tests."""

import json

from docfold.operators.expand import expand_json_fields
from docfold.operators.state import live_documents
from docfold.operators.tables import document_cells, document_table, write_document_tables
from docfold.plans.documents import documents_to_tables
from docfold.sources.tables import read_table


def resolve(document, pointer):
    """The value that a JSON Pointer names."""
    for token in pointer.split("/")[1:]:
        token = token.replace("~1", "/").replace("~0", "~")
        document = document[int(token) if isinstance(document, list) else token]
    return document


def count_values(value):
    if isinstance(value, (dict, list)):
        return sum(map(count_values, value.values() if isinstance(value, dict) else value))
    return value is not None


def rows_of(spark, tmp_path, documents):
    df = spark.createDataFrame([("p$r", str(i), d) for i, d in enumerate(documents)], "destination string, key string, value string")
    write_document_tables(df, str(tmp_path / "tables"))
    return str(tmp_path / "tables")


def test_cells(spark, tmp_path):
    folder = rows_of(spark, tmp_path, [
        '{"items":[{"seq":1,"tags":["x",true,[2.50]]},"alone",null,{},[]],"a/b~":{"":"\\u00e9","n":null},"a":{}}',
        '{"n":123456789012345678901234567890,"t":"\\ud800!"}', "{}", '{"deep":' + "[" * 200 + "7" + "]" * 200 + "}"])
    got = {(r.key, r.row_path, r.field): (r.type, r.text, r.number) for r in document_cells(spark, folder).collect()}
    assert got == {
        ("0", "/items/0", "/seq"): ("number", None, 1.0), ("0", "/items/0/tags/0", ""): ("string", "x", None),
        ("0", "/items/0/tags/1", ""): ("boolean", "true", None), ("0", "/items/0/tags/2/0", ""): ("number", None, 2.5),
        ("0", "/items/1", ""): ("string", "alone", None), ("0", "", "/a~1b~0/"): ("string", "é", None),
        ("1", "", "/n"): ("number", None, 123456789012345678901234567890.0), ("1", "", "/t"): ("string", "?!", None),
        ("3", "/deep" + "/0" * 200, ""): ("number", None, 7.0)}


def test_columns_lose_no_value(spark, tmp_path):
    folder = rows_of(spark, tmp_path, [
        '{"long":9007199254740993,"double":1,"mixed":1,"exact":0.1,"flag":true,"items":[{"code":"a"},5]}',
        '{"long":-1,"double":2.5,"mixed":"1","exact":0.12345678901234567890123,"flag":null,"items":[{"code":"b"}]}'])
    documents = document_table(spark, folder, "p$r")
    assert dict(documents.dtypes) == {"key": "string", "row_path": "string", "/long": "bigint", "/double": "double", "/mixed": "string",
                                      "/exact": "string", "/flag": "boolean"}
    assert [tuple(r) for r in documents.orderBy("key").select("/long", "/double", "/mixed", "/exact", "/flag").collect()] == [
        (9007199254740993, 1.0, "1", "0.1", True), (-1, 2.5, "1", "0.12345678901234567890123", None)]
    items = document_table(spark, folder, "p$r", "/items/~")
    assert sorted(map(tuple, items.select("key", "row_path", "/code", "value").collect()), key=str) == [
        ("0", "/items/0", "a", None), ("0", "/items/1", None, 5), ("1", "/items/0", "b", None)]


def test_every_value_of_the_live_documents_is_there_once(spark, odd_dir):
    documents = expand_json_fields(live_documents(read_table(spark, odd_dir, "change_log")))
    expected = {(r.destination, r.key): json.loads(r.value) for r in documents.collect()}
    cells = documents_to_tables(spark, odd_dir).collect()
    assert len({tuple(c[:4]) for c in cells}) == len(cells) == sum(map(count_values, expected.values())) > 0
    for c in cells:
        value = resolve(expected[c.destination, c.key], c.row_path + c.field)
        assert value == {"number": c.number, "string": c.text, "boolean": c.text == "true"}[c.type]
        assert isinstance(value, bool) == (c.type == "boolean")
