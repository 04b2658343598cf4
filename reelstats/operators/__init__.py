"""DataFrame operators: relational building blocks, moments and quality checks."""
