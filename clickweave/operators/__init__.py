"""DataFrame operators: windows, event time, running aggregates, routing, layout, timers."""
