"""DataFrame-to-DataFrame operators: cleaning, gold summaries, market views, pricing rules, extraction."""
