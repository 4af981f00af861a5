"""DataFrame operators: transforms, quality checks, record versions, code lists."""
