from txnlake.__main__ import available_jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    jobs = available_jobs()
    assert {"monthly_risk_summary", "transaction_fact", "customer_history_scd2", "quality_counts"} <= set(jobs)
    assert all(fn.__doc__ for fn in jobs.values())
    assert main(["--list"]) == 0
    assert "monthly_risk_summary" in capsys.readouterr().out
