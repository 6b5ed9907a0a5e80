"""Named jobs: each reads the tables of one folder and returns (or writes) its result table."""
