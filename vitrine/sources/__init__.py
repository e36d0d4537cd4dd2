"""Reading the input tables and writing the layers: bronze, silver, gold, ledgers, outboxes, reports."""
