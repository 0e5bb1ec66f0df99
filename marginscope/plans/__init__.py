"""Business questions, drill-downs and reports over the flat fact, and publishing of layers."""
