"""Tables and models for analysts, derived from the change history."""
