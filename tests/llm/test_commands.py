"""Tests for running the operators through the CLI. The pages and email address are synthetic."""

import random

import pytest

from ratingyard.cli.main import build_jobs_parser, run_command
from ratingyard.llm.commands import JOBS, main
from tests.build import create_df, collect_rows
from tests.llm.build import generate_text


@pytest.fixture
def command(spark, tmp_path):
    def run(name, *args):
        output_path = str(tmp_path / name)
        args = [name, *map(str, args), "--save", output_path, "--show", "0"]
        run_command(spark, build_jobs_parser("corpus", "", JOBS).parse_args(args))
        return spark.read.parquet(output_path)

    return run


def test_every_command_supports_help(capsys):
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            main([job.__name__.replace("_", "-"), "--help"])
    assert "shingle_words" in capsys.readouterr().out


def test_command_reads_output_of_previous_command(spark, command, tmp_path):
    pages = create_df(
        spark, "html string", [("<nav>Home</nav><p>Write to a@example.org",)]
    )
    pages.write.parquet(f"{tmp_path}/pages")
    command("extract-main-text", tmp_path / "pages")
    masked = command("mask-personal-data", tmp_path / "extract-main-text")
    assert collect_rows(masked, "text") == [("Write to [EMAIL]",)]


def test_settings_and_optional_tables_are_passed_to_operators(spark, command, tmp_path):
    rng = random.Random(15)
    docs_path = f"{tmp_path}/docs"
    rows = [(0, "aa", generate_text(rng, 30)), (1, "cc", generate_text(rng, 90, "cc"))]
    create_df(spark, "doc_id bigint, lang string, text string", rows).write.parquet(
        docs_path
    )
    filtered = command(
        "drop-low-quality",
        docs_path,
        "--trusted",
        docs_path,
        "--rules",
        '{"min_words": 50}',
    )
    assert collect_rows(filtered, "doc_id") == [(1,)]
    assert collect_rows(command("judge-quality", docs_path), "kept") == [
        (True,),
        (True,),
    ]
    assert (
        command("identify-languages", docs_path, docs_path)
        .filter("lang = lang_pred")
        .count()
        == 2
    )
    scored = command(
        "score-texts", docs_path, "--train-where", "lang = 'aa'", "--order", 1
    )
    assert sorted(collect_rows(scored, "doc_id", "held_out")) == [(0, False), (1, True)]


@pytest.mark.parametrize("similarity", ['{"percent": 101}', '{"typo": 1}', "80"])
def test_invalid_settings_fail_during_argument_parsing(similarity):
    with pytest.raises(SystemExit, match="2"):
        main(["similar-groups", "docs", "--similarity", similarity])
