from tillroll.__main__ import JOBS, main


def test_list_names_every_job(capsys):
    main(["list"])
    out = capsys.readouterr().out
    assert "customer_sales_gold" in out and "drift_report" in out
    assert "customer_sales_gold" in JOBS and "refresh_retail" not in JOBS


def test_run_prints_rows(spark, small_dir, capsys):
    main(["run", "state_summary", "--source-dir", small_dir, "--show", "2"])
    out = capsys.readouterr().out
    assert "state_summary: 4 rows" in out


def test_explain_prints_the_plan(spark, small_dir, capsys):
    main(["explain", "sales_gold_rows", "--source-dir", small_dir])
    out = capsys.readouterr().out
    assert "Physical Plan" in out and "PushedFilters" in out
