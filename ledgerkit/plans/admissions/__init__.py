"""Admissions: dirty batch loads -> clean tables; version logs -> silver and gold;
the nine admissions questions in clean, raw and gold form."""
