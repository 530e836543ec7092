"""The data model: staging views, order facts, marts and cleaned dimensions."""
