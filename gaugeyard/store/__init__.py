"""Storage and maintenance of the Parquet tables written by loads."""
