"""Select the API pages to load into bronze from the fetcher's request log, and audit that log."""
