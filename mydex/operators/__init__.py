"""DataFrame → DataFrame operators of the convert, preprocess and report jobs."""
