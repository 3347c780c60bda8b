"""Readers that parse landing files, exports, reports and web pages into typed rows."""
