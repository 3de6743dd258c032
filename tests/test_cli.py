def test_cli_runs_a_job(spark, small_root, capsys):
    from slabstat.__main__ import main
    from slabstat import session
    original = session.build_session
    session.build_session = lambda *a, **k: spark
    try:
        main(["card_count", small_root, "--show", "1"])
    finally:
        session.build_session = original
    assert "card_count" in capsys.readouterr().out
