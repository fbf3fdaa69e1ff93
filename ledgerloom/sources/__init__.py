"""Sources and sinks: fixed source schemas, file formats, object listings and layer tables."""
