"""Parse, quarantine, audit and merge CSV order files delivered after the export."""
