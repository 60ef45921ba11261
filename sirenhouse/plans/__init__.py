"""Load steps. Each one updates a `Warehouse`; `runner` orchestrates, logs and retries them."""
