"""Extract the main text of web pages by inferring each host's template."""
