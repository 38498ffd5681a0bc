import pytest

from askhouse.cli import main
from tests.support import query_archive, assert_rows_equal


def test_load_then_query(spark, odd_site, tmp_path, capsys):
    lake_args = ["--lake", str(tmp_path), "--gold", f"{tmp_path}/elsewhere"]
    main(
        [
            "refresh",
            "--exports",
            odd_site,
            "--years",
            "2019",
            "2020",
            "2021",
            *lake_args,
        ]
    )
    assert "deduplicated" in capsys.readouterr().out

    main(["gold", "--replace", *lake_args])
    main(["obsolete", "--keep-versions", "1", *lake_args])
    assert f"{tmp_path}/elsewhere/top_tags/" in capsys.readouterr().out

    main(["preview", "silver", "users", *lake_args])
    assert "reputation: binary" in capsys.readouterr().out

    query = "SELECT * EXCEPT (load_date) FROM gold.vote_stats_per_post"
    main(["sql", query, "--output", f"{tmp_path}/votes", *lake_args])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/votes"),
        query_archive(odd_site, "FROM vote_counts"),
    )

    main(
        [
            "report",
            "reputable_users",
            f"{tmp_path}/silver",
            "--output",
            f"{tmp_path}/users",
        ]
    )
    expected = query_archive(odd_site, "SELECT id, points, display_name FROM reputable")
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/users"), expected)


@pytest.mark.parametrize(
    "arguments",
    [
        "report no_such_report somewhere",
        "tables --lake somewhere --conf no_value",
        "bronze --lake somewhere --published https://files.example --since 2021-01-01",
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments.split())
