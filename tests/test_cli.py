import pytest

from firstbill.catalog import jobs
from firstbill.cli import build_parser
from firstbill.sources.tables import read_table
from tests import tables


def test_every_job_supports_help_flag(capsys):
    parser = build_parser()
    for name in jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
    assert "--setup.recipe.max-income" in capsys.readouterr().out
