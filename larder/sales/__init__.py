"""Transform POS lines into the sales fact table, sales marts and finance reconciliation."""
