"""End-to-end CLI tests for the sender and recipient workflows."""

import shlex

import pytest

from cdcflow import cli
from cdcflow.plans.shares import open_partitioned_table
from cdcflow.sources.datasets import read_table
from cdcflow.sources.opening import read_rows
from tests.helpers import to_multiset, deliver, make_feed_df, write_landing_file


@pytest.fixture
def run(spark, tmp_path, awkward_data, capsys):
    """Return a CLI runner that expands ``~/`` to ``tmp_path`` and ``@name`` to a dataset table."""

    def expand_path(arg):
        if arg.startswith("@"):
            return f"{awkward_data}/{arg[1:]}.parquet"
        return arg.replace("~/", f"{tmp_path}/")

    def run_command(command, status=0):
        assert (
            cli.main([expand_path(arg) for arg in shlex.split(command)], spark)
            == status
        )
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_command


@pytest.fixture
def rows_at(spark, tmp_path):
    return lambda name: to_multiset(read_rows(spark, str(tmp_path / name)))


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert cli.COMMANDS[name].run.__doc__.split()[0] in capsys.readouterr().out


def test_full_lifecycle_from_ingest_through_replication_to_reset(
    run, rows_at, tmp_path
):
    ingest_command = (
        "ingest --landing ~/in --table ~/t --feed ~/f --checkpoint ~/c --trigger once"
    )
    write_landing_file(tmp_path / "in", "1.csv", ['"Pine, Upper",1', "Oak,2"], day=1)
    run(ingest_command)
    run("publish --table ~/t --feed ~/f --version 1 --share ~/share")
    run("setup --replica ~/r --copy ~/copy")
    run("refresh --source ~/share --copy ~/copy")
    assert "mark=0, head=1" in run("sync --feed ~/share --replica ~/r")

    write_landing_file(tmp_path / "in", "2.csv", ["Oak,3"], day=2)
    run(ingest_command)
    run("publish-commits --feed ~/f --share ~/share")
    assert "mark=1, head=2" in run("sync --feed ~/share --replica ~/r --mode unguarded")
    run("bootstrap --share ~/share --replica ~/r2")
    run("rebuild --feed ~/share --staging ~/staging --replica ~/r3")
    run("catch-up --feed ~/share --replica ~/r4 --commits-per-step 1")
    for replica in ("r", "r2", "r3", "r4"):
        assert rows_at(replica) == to_multiset([("Pine, Upper", 1, 1), ("Oak", 3, 2)])
    assert "wrong_amount" in run("reconcile --source ~/copy --replica ~/r")
    assert "Pine, Upper" in run("preview --feed ~/share")

    assert "replaced 2 files" in run("compact --feed ~/f")
    assert ".parquet" in run("unused-files --table ~/f")
    assert "version 3" in run("restore --feed ~/f --version 1")
    run("purge --feed ~/f --version 3")
    run("retain --feed ~/f --version 3")
    assert "must be rebuilt" in run("sync --feed ~/f --replica ~/r", status=1)

    run("reset --replica ~/r --copy ~/copy")
    run("reset-source --table ~/t --feed ~/f --share ~/share")
    assert not rows_at("r") and not rows_at("t")
    assert "there is no table" in run("show --table ~/share", status=1)


def test_custom_schema_and_composite_key(run, rows_at, tmp_path):
    # The malformed last line is synthetic test data.
    write_landing_file(
        tmp_path / "in", "1.csv", ["1,x,1.5", "1,x,2.5", "1,y,0.5", "2,z,much"]
    )
    landing_args = "--landing ~/in --schema 'shop int, item string, price double'"
    assert "false" in run(f"audit-landing {landing_args}")
    assert "bad_price" in run(
        f"backfill {landing_args} --table ~/all --quarantine ~/q --name first"
    )
    run(f"ingest-upserts {landing_args} --table ~/t --feed ~/f --key shop,item:price")
    run("sync --feed ~/f --replica ~/r --key shop,item")
    assert rows_at("r") == to_multiset(
        [(1, "x", 2.5, 1), (1, "y", 0.5, 1), (2, "z", None, 1)]
    )


def test_follow_excludes_deleted_keys_from_replica(spark, run, rows_at, tmp_path):
    deliver(
        tmp_path / "in",
        "1",
        make_feed_df(spark, [("a", 1, "insert", 1), ("b", 1, "delete", 2)]),
    )
    run(
        "follow --inbox ~/in --replica ~/r --checkpoint ~/c --trigger once --output ~/out"
    )
    assert rows_at("r") == rows_at("out") == to_multiset([("a", 1, 1)])


def test_commands_on_plain_parquet(spark, run, rows_at, awkward_data, tmp_path):
    share_args = "--grants @share_grants --catalog @share_tables"
    assert "open.traffic.routes_" in run(f"list-tables --name north_desk {share_args}")
    assert "untouched" in run(
        "dry-run --staging @staged_changes --replica @sync_replica"
    )
    assert "problem" in run("audit-feed --feed @change_feed")
    run(
        f"sync-share --name north_desk {share_args} --feed @route_feed --replica ~/routes"
    )
    run(f"deliver {share_args} --feed @route_feed --destination ~/out")
    run(
        "capture --snapshots @source_snapshots --commits @commit_history --feed ~/captured"
    )
    run(
        "publish-filtered --feed @change_feed --visible 'amount > 5' --destination ~/filtered"
    )
    run("history --feed @change_feed --destination ~/history")
    run(
        "as-of --feed @change_feed --commits @commit_history --instant 2024-01-16 --output ~/then"
    )
    for name in (
        "routes",
        "out/recipient=north_desk",
        "captured",
        "filtered",
        "history",
        "then",
    ):
        assert not read_rows(spark, str(tmp_path / name)).isEmpty()

    run("refresh --source @sync_replica --copy ~/r")
    run("merge --staging @staged_changes --replica ~/r --clauses deletes")
    assert "merge_delete_only: The replica" in run("list-queries")
    assert "no query" in run("query --name nothing --data ~/", status=1)
    run(f"query --name merge_delete_only --data {awkward_data} --output ~/expected")
    assert rows_at("r") == rows_at("expected")


def test_maintenance_commands_on_adopted_tables(run):
    run("adopt --source @sync_replica --table ~/r")
    assert "exists already" in run("adopt --source @sync_replica --table ~/r")
    assert "removed_rows" in run("dedupe --replica ~/r")
    unique_key_sql = "SELECT count(origin) = count(DISTINCT origin) FROM t"
    assert "true" in run(f"show --table ~/r --sql '{unique_key_sql}'")
    relay_command = "relay --staging @staged_changes --replica ~/r --feed ~/relayed"
    assert "committed version 1" in run(relay_command) and "nothing changed" in run(
        relay_command
    )
    assert "change_type" in run(
        "merge-sql --staging @staged_changes --replica ~/r --rejects ~/no"
    )

    run("adopt --source @change_feed --table ~/f")
    correction_command = (
        "correct --feed ~/f --source @refresh_replica --destination ~/corrections"
    )
    assert "_change_type" in run(f"{correction_command} --version 100")
    assert "beyond the feed" in run(f"{correction_command} --version 500", status=1)
    assert "held_amount" in run(
        "conflicts --feed ~/f --replica ~/r --destination ~/conflicts"
    )
    assert "there is no table" in run("sync --feed ~/nowhere --replica ~/r", status=1)


def test_maintenance_commands_on_shared_tables(spark, run, awkward_data, tmp_path):
    open_partitioned_table(spark, f"{tmp_path}/r").overwrite(
        read_table(spark, awkward_data, "route_replica")
    )
    route_args = "--feed @route_feed --replica ~/r"
    assert "ahead" in run(f"lag --catalog @share_tables {route_args}")
    assert "[4]" in run(f"recover-resets {route_args}")
    assert "ahead" not in run(f"lag --catalog @share_tables {route_args}")
    assert "remark" in run(f"widen {route_args}")
    assert "remark" in run(f"repair {route_args} --destination ~/repairs")


def test_commands_read_and_write_catalog_tables(spark, run, rows_at):
    for table in ("@sync_replica", "@refresh_replica", "table:traffic_copy"):
        run(f"show --table {table} --output table:traffic_copy")
    run("refresh --source table:traffic_copy --copy ~/copy")
    assert (
        rows_at("copy") == to_multiset(spark.table("traffic_copy")) != to_multiset([])
    )


def test_catalog_tables_match_current_rows_after_each_job(spark, run, tmp_path):
    def select_all(table_name):
        return to_multiset(spark.sql(f"SELECT * FROM {table_name}"))

    for day in (1, 2):
        write_landing_file(tmp_path / "in", f"{day}.csv", [f"Oak,{day}"], day=day)
        run(
            "ingest --landing ~/in --table table:sent --feed ~/f --checkpoint ~/c --trigger once"
        )
        run("refresh --source table:sent --copy table:refreshed")
        run("sync --feed ~/f --replica table:synced")
        assert (
            select_all("sent")
            == select_all("refreshed")
            == to_multiset([("Oak", 1), ("Oak", 2)][:day])
        )
        assert select_all("synced") == to_multiset([("Oak", day, day)])
    run("reset --replica table:synced --copy table:refreshed")
    assert (
        not select_all("synced")
        and spark.table("synced").columns[-1] == "latest_version"
    )
