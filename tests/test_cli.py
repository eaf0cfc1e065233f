from datetime import datetime

import pytest

from listenlake.cli import find_jobs, main
from listenlake.streaming.listening import listening_sessions
from tests.support import write_parquet_tables, write_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in find_jobs())


def test_passes_options_to_job(spark, tmp_path):
    data_dir = write_parquet_tables(
        tmp_path,
        users=[dict(id=i, username="u") for i in range(3)],
        track_comments=[
            dict(id=i, user_id=i, created_at=datetime(2024, 5, 1)) for i in range(3)
        ],
    )
    main(
        [
            "top_recent_commenters",
            data_dir,
            "--k",
            "2",
            "--as-of",
            "2024-05-15",
            "--save",
            f"{data_dir}/top",
        ]
    )
    assert spark.read.parquet(f"{data_dir}/top").count() == 2


def test_job_writes_to_output_dir_and_prints_result(typical, lake, capsys):
    main(["weekly_new_users", typical, "--out-dir", lake.root])
    assert lake.table("weekly_new_users").exists
    assert "new_users" in capsys.readouterr().out


def test_follow_processes_available_data_and_exits(lake, tmp_path):
    listens = [dict(id=1, user_id=1, listened_at=datetime(2024, 5, 1))]
    write_rows(tmp_path / "feed" / "first.parquet", "listening_history", listens)
    main(["follow", "sessions", str(tmp_path / "feed"), "--out-dir", lake.root])
    assert listening_sessions(lake).count() == 1
