"""DataFrame operators that accept any DataFrame of documents and do not depend on the mail archive's layout."""
