import pytest

from ratingflow import cli

BASE = ["--kafka-servers", "broker:9092", "--ratings-topic", "ratings", "--alert-topic", "alerts",
        "--catalog", "/data/titles.csv", "--checkpoint-root", "/shared/ck",
        "--table-path", "/shared/rollup"]


def test_defaults_are_the_frequent_preset_in_early_mode():
    args, preset = cli.settings(BASE)
    assert args.mode == "early" and args.starting_offsets == "latest"
    assert (preset.window_days, preset.min_count, preset.min_mean) == (1, 2, 2.0)


@pytest.mark.parametrize("extra", [["--mode", "A"], ["--window-days", "0"], ["--mode", "C"], ["--source-option", "minPartitions"],
                                   ["--jdbc-url", "jdbc:none", "--report-path", "/shared/report"]])
def test_bad_settings_are_refused_before_starting(extra):
    with pytest.raises(SystemExit):
        cli.settings(BASE + extra)


def test_a_rollup_table_is_required():
    with pytest.raises(SystemExit):
        cli.settings(BASE[:-2])
