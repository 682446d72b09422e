SELECT count(*) - count(COLUMNS(*)) FROM accounts
