"""Jobs that load requests, payloads, spans and legacy tables into a store."""
