"""The session fixture comes from the tests above this folder."""
