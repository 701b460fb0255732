"""The command line runs a job and shows its rows."""

from __future__ import annotations

from marketlake.__main__ import main


def test_job_command_shows_rows(spark, sf0001, capsys):
    main(["job", "installment_distribution", sf0001, "--show", "3"])
    out = capsys.readouterr().out
    assert "payment_installments" in out and "avg_value" in out
