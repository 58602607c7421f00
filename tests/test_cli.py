import pytest

from parcelmood.cli import main
from parcelmood.ml.runs import RunStore
from parcelmood.sources.dataset import read_processed_orders
from parcelmood.sources.lake import Lake


@pytest.fixture
def run(spark, capsys):
    def run_command(command):
        assert main(command.split()) == 0
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_ingestion_to_serving(spark, tiny_tables, tmp_path, run):
    lake = Lake(spark, str(tmp_path))
    lake.inbox.put(read_processed_orders(spark, tiny_tables), "rows")
    run(f"watch --lake {lake.root} --schema-of {lake.inbox.path}/rows.parquet")
    assert "Delivered 20 rows" in run(
        f"sample --lake {lake.root} --size 20 --day 2025-02-01"
    )
    assert "Added 20 rows" in run(f"load --lake {lake.root}")

    common_args = f"--dataset {lake.dataset.path} --runs {lake.runs_dir}"
    run(f"train {common_args} --family selected_logistic --param features_kept=5")
    run_id = RunStore(spark, lake.runs_dir).log().first().run_id
    assert run_id in run(f"leaderboard --runs {lake.runs_dir}")
    assert f"Scored {lake.dataset.read().count()} rows" in run(
        f"score {common_args} --model {run_id} --out {tmp_path}"
    )
    serve_output = run(
        f"serve --tables {tiny_tables} --runs {lake.runs_dir} --model {run_id} --out {tmp_path}/served"
    )
    assert "ok|" in serve_output and "error|" in serve_output


def test_exits_nonzero_on_failed_quality_gate_or_missing_input(
    spark, odd_tables, tmp_path, caplog
):
    assert (
        main(["validate", "--dataset", f"{odd_tables}/processed_orders.parquet"]) == 1
    )
    assert "non_negative(delivery_days)" in caplog.text
    assert main(["build", "--lake", str(tmp_path)]) == 1
    assert "lacks shop_orders.parquet" in caplog.text
