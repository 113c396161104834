"""End-to-end jobs. Each public job takes ``(spark, tables_dir)``, reads the project tables
below ``tables_dir`` and returns a DataFrame. Jobs that export files take an optional ``out``
folder (a new one below the shared checkpoint folder by default) and return what they read
back."""
