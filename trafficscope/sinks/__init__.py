"""Writers: publication, verdict archive, quarantine and bounded text chunks."""
