"""DataFrame operators of the migration: profile, classify, transform, load, validate, review, audit."""
