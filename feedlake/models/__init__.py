"""Models trained on the stored tables: credit risk, merchant categories, behaviour and fraud."""
