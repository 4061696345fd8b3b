"""Row builders and assertion helpers shared by the tests."""
