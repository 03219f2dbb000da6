"""Apply new deliveries to stored tables. Updates are idempotent, order-independent and safe to interrupt."""
