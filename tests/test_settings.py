import json
from dataclasses import asdict

import pytest

from tierline.cli import read_settings
from tierline.errors import SettingsError
from tierline.settings import DEFAULTS, fingerprint


def test_override_changes_one_value_without_mutating_original():
    overridden = DEFAULTS.override({"quality.price.high": 100_000})
    assert (overridden.quality.price.high, DEFAULTS.quality.price.high) == (
        100_000,
        200_000,
    )
    assert overridden.quality.year == DEFAULTS.quality.year


def test_fingerprint_depends_on_values_not_representation():
    assert fingerprint(
        DEFAULTS.override({"quality.price.high": 200_000})
    ) == fingerprint(DEFAULTS)
    assert fingerprint(DEFAULTS.override({"seed": 1})) != fingerprint(DEFAULTS)


def test_settings_round_trip_through_json():
    settings = DEFAULTS.override({"drop_guard.whitelist": [], "tier_edges": [1, 2, 3]})
    assert DEFAULTS.override(json.loads(json.dumps(asdict(settings)))) == settings


@pytest.mark.parametrize(
    "change",
    [
        {"quality.prize.high": 1},
        {"seed": "forty-two"},
        {"seed": True},
        {"seed.low": 1},
        {"quality": 3},
        {"tier_edges": [3, 2, 1]},
        {"sampling.test_share": 0.9},
    ],
)
def test_rejects_invalid_settings(change):
    with pytest.raises(SettingsError):
        DEFAULTS.override(change)


def test_cli_overrides_take_precedence_over_config_file(tmp_path):
    config_path = tmp_path / "settings.toml"
    config_path.write_text("seed = 1\n[models.boosted]\nmax_depth = 6\n")
    settings = read_settings(
        config_path, ["seed=2", "compression=zstd", "ingest.strict=true"]
    )
    assert (settings.seed, settings.compression, settings.ingest.strict) == (
        2,
        "zstd",
        True,
    )
    assert settings.models.boosted.max_depth == 6
