"""Jobs of (session, table folder) -> DataFrame that wire sources to operators."""
