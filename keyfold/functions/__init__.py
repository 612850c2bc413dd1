"""Column expressions shared by the jobs: text tests, error texts, record codecs."""
