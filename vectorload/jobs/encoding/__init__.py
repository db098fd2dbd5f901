"""Jobs that preview the output of individual load steps without sending anything."""
