"""Sources: text lines (with their file names), word lists, records framed
between two tags, Avro read through a reader schema, JDBC tables read in
parallel id ranges, and the parquet tables the jobs run on."""
