"""CLI tests, from argument validation to an end-to-end refresh from delimited files."""

import csv
import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from segmentry import cli
from segmentry.catalog import JOBS
from segmentry.operators import encoders
from segmentry.schema import PROFILE_FIELDS, TITLE_FIELDS
from segmentry.sources import deliveries
from tests import samples
from tests.compare import query, run_reference_query
from tests.samples import DECEMBER, MARCH

REFRESH_COMMAND = (
    "refresh --market xa --market-id 1 --end-date 20240331 --output-dir out"
)


def test_refresh_months_and_window_years_default_to_three():
    options = cli.parse_arguments(REFRESH_COMMAND.split())
    assert (options.market, options.market_id, options.end_date) == (
        "XA",
        1,
        date(2024, 3, 31),
    )
    assert (options.refresh_months, options.window_years) == (3, 3)


@pytest.mark.parametrize(
    "arguments",
    [
        REFRESH_COMMAND.replace("--market xa", ""),
        REFRESH_COMMAND.replace("--market-id 1", ""),
        REFRESH_COMMAND.replace("--end-date 20240331", ""),
        REFRESH_COMMAND.replace("xa", "x/"),
        REFRESH_COMMAND.replace("-id 1", "-id one"),
        REFRESH_COMMAND.replace("0331", "0231"),
        f"{REFRESH_COMMAND} --refresh-months 0",
        f"{REFRESH_COMMAND} --window-years 1.5",
        f"{REFRESH_COMMAND} --metric chebyshev",
        f"{REFRESH_COMMAND} --top-titles 0",
        f"{REFRESH_COMMAND} --delimiter ab",
        "run pretrained_sentence_embeddings",
        "run no_such_job",
        "run rising_titles --set depth=3",
        "run request_translation",
        "run document_embeddings --use encoder=no.such:thing",
    ],
)
def test_missing_or_invalid_arguments_exit_before_starting_spark(
    arguments, monkeypatch
):
    monkeypatch.setattr(
        cli, "build_session", lambda: pytest.fail("a session was started")
    )
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments.split())
    assert exc_info.value.code == 2


def test_resolves_plugins_by_module_and_object_name():
    arguments = "run document_embeddings --use encoder=segmentry.operators.encoders:hashed_words"
    assert cli.parse_arguments(arguments.split()).parameters == {
        "encoder": encoders.hashed_words
    }


def test_every_job_is_listed_and_documented(capsys):
    cli.main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [job for job in JOBS if f"`{job}`" not in readme] == []


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda arguments: cli.main(arguments.split())


def test_job_accepts_parameters_and_writes_result(command, odd_dir, tmp_path):
    command(
        f"run vector_neighbours --data-dir {odd_dir} --set k=2 --result {tmp_path}/result"
    )
    assert set(pq.read_table(tmp_path / "result")["rank"].to_pylist()) == {1, 2}


def write_input_files(data_dir: str, folder: Path, end_date: date) -> str:
    """Write one market's inputs as delimited files and return the CLI options for their paths."""
    folder.mkdir()
    for name, fields in (
        ("viewer_profiles", PROFILE_FIELDS),
        ("title_streams", TITLE_FIELDS),
    ):
        predicate = f"country_code = 'XA' AND profile_end = '{end_date}'"
        rows = (
            query(data_dir, f"FROM {name} WHERE {predicate}")
            .select(list(fields))
            .to_pylist()
        )
        replacements = {"None": "", "nan": "NaN", "inf": "1e999", "-inf": "-1e999"}
        lines = (
            "\t".join(replacements.get(str(v), str(v)) for v in row.values())
            for row in rows
        )
        text = "".join(
            line.replace("\n", " ").replace("\r", " ") + "\n" for line in lines
        )
        (folder / name).write_text(text, encoding="utf-8")
    for name in ("genre_centroids", "habit_centroids", "segment_names"):
        rows = query(data_dir, f"FROM {name} WHERE country_code = 'XA'").to_pylist()
        columns = sorted(set(rows[0]) - {"country_code", "line_no"})
        with (folder / name).open("w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, ["note", *columns], extrasaction="ignore")
            writer.writeheader()
            writer.writerows(rows)
    return " ".join(
        f"--{path.name.replace('_', '-')} {path}" for path in folder.iterdir()
    )


def test_consecutive_refreshes_from_files_match_refresh_from_tables(
    command, tmp_path, capsys
):
    tables = samples.make_edge_case_tables()
    # Delimited files cannot distinguish an empty title from a null one.
    streams = [(*row[:4], row[4] or None, *row[5:]) for row in tables["title_streams"]]
    data_dir = samples.write(tmp_path / "tables", tables | {"title_streams": streams})
    base_args = f"refresh -m XA -i 1 --min-customers 0 --data-dir {tmp_path} --output-dir {tmp_path}/o"
    command(
        f"{base_args} -e 2023-12-31 --step score {write_input_files(data_dir, tmp_path / 'a', DECEMBER)}"
    )
    assert not (tmp_path / "o" / "reports").exists()
    command(
        f"{base_args} -e 2024-03-31 {write_input_files(data_dir, tmp_path / 'b', MARCH)}"
    )

    stdout = capsys.readouterr().out.replace(" ", "")
    outputs = run_reference_query(data_dir, "quarterly_refresh").to_pylist()
    for row in (row for row in outputs if row["profile_end"] == MARCH):
        assert f"|XA|2024-03-31|{row['output']}|{row['n_rows']}|" in stdout
    lines = (
        (tmp_path / "o" / "label_files" / "labels_20240331_xa.csv")
        .read_text()
        .splitlines()
    )
    labels = run_reference_query(data_dir, "quartile_labels").to_pylist()
    labels = [row for row in labels if row.pop("profile_end") == MARCH]
    expected = (",".join(map(str, row.values())).replace("None", "") for row in labels)
    assert sorted(lines) == sorted(expected)


def test_refresh_fails_without_profiles(command, odd_dir, tmp_path):
    with pytest.raises(SystemExit, match="no profiles of XA"):
        command(
            f"refresh -m XA -i 1 -e 20200331 --data-dir {odd_dir} --output-dir {tmp_path}"
        )


def test_report_requires_completed_scoring_and_resume_reuses_scores(
    command, odd_dir, tmp_path
):
    base_args = (
        f"refresh -m XA -i 1 -e 20240331 --data-dir {odd_dir} --output-dir {tmp_path}"
    )
    with pytest.raises(RuntimeError, match="scoring has not finished"):
        command(f"{base_args} --step report")
    command(f"{base_args} --step score")
    score_files = set((tmp_path / "scores").rglob("part-*"))
    command(f"{base_args} --resume")
    assert score_files and set((tmp_path / "scores").rglob("part-*")) == score_files
    assert (tmp_path / "label_files" / "labels_20240331_xa.csv").is_file()


def test_input_files_use_delivery_validation_rules(spark, command, odd_dir, tmp_path):
    # Synthetic lines: a valid record, an unexpected header and a record with a malformed number.
    lines = ["1|TV|t1|g1|A\ttab|60", "|".join(TITLE_FIELDS), "2|TV|t1|g1|Name|1h"]
    folder = tmp_path / "delivery" / "titles_mkt1_xa_20240331"
    folder.mkdir(parents=True)
    (folder / "a.txt").write_text("\n".join(lines))
    base_args = (
        f"refresh -m XA -i 1 -e 20240331 --data-dir {odd_dir} --output-dir {tmp_path}/o"
    )
    command(
        f"{base_args} --step score --title-streams {folder} --delimiter | --link sqrt_inverse"
    )
    JOBS["title_unload_ingest"](
        spark, odd_dir, f"{tmp_path}/job", 0, str(folder.parent), "|"
    )

    layout = deliveries.TITLE_LAYOUT
    for read_rows, line_numbers in ((layout.accepted, [1]), (layout.rejected, [2, 3])):
        actual = sorted(
            read_rows(spark, f"{tmp_path}/o/deliveries/xa_20240331").collect()
        )
        assert actual == sorted(read_rows(spark, f"{tmp_path}/job").collect())
        assert [row.line_no for row in actual] == line_numbers
    manifest = json.loads(
        (tmp_path / "o" / "manifests" / "xa_20240331.json").read_text()
    )
    assert manifest["settings"]["link"] == "sqrt_inverse"


@pytest.mark.parametrize(
    "option", ["--data-dir", "--viewer-profiles", "--genre-centroids"]
)
def test_missing_path_fails_before_writing_output(command, odd_dir, tmp_path, option):
    base_args = (
        f"refresh -m XA -i 1 -e 20240331 --data-dir {odd_dir} --output-dir {tmp_path}/o"
    )
    with pytest.raises(SystemExit, match="no .* at .*nowhere"):
        command(f"{base_args} {option} {tmp_path}/nowhere")
    assert not (tmp_path / "o").exists()
