"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

from quire import cli


def test_list_names_every_job(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert {"keyword_frequency_rank", "best_books", "stream_price_refresh",
            "train_section_model", "top_teams"} <= set(names)


def test_run_writes_result(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/teams"
    assert cli.main(["top_teams", "--base", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 75
    found = f"{scratch_dir}/article"
    least = spark.read.parquet(f"{sf001}/articles.parquet").agg({"article_id": "min"}).first()[0]
    assert cli.main(["get_article", "--base", sf001, "--out", found, "--format", "json",
                     "--param", f"article_id={least}"]) == 0
    assert spark.read.json(found).select("article_id").distinct().count() == 1


def test_values_take_the_type_of_their_parameter():
    import datetime as dt
    assert cli.typed("5", 10) == 5 and cli.typed("5", "text") == "5"
    assert cli.typed("2025-01-15", None) == dt.date(2025, 1, 15)
    assert cli.typed("1,2", None) == [1, 2] and cli.typed("U.S.", None) == "U.S."
