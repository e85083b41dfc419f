"""The command line runs a whole lake refresh over invented raw files."""

from paddock.__main__ import main

from test_ingest import write_raw_zone


def test_all_then_snapshot_reload(spark, tmp_path, capsys):
    root = str(tmp_path / "lake")
    write_raw_zone(root)
    assert main(["all", "--root", root, "--source", "cli"]) == 0
    lines = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert lines["results"] == "5" and lines["race_results"] == "3" and len(lines) == 11
    assert main(["full-load-circuits", "--root", root, "--file-date", "2026-04-18"]) == 0
    assert capsys.readouterr().out.strip() == "circuits\t2"


def test_ingest_then_refresh(spark, tmp_path, capsys):
    root = str(tmp_path / "lake")
    write_raw_zone(root)
    assert main(["ingest", "--root", root]) == 0
    loaded = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(loaded) == {"circuits", "races", "constructors", "drivers", "results", "pitstops", "lap_time", "qualifying"}
    assert main(["refresh", "--raw", f"{root}/raw", "--processed", f"{root}/processed", "--presentation", f"{root}/presentation"]) == 0
    built = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert built["race_results"] == "3" and set(built) == {"race_results", "driver_standings", "constructor_standings"}
