from wardlight.cli import build_parser, main
from wardlight.llm import jobs

if __name__ == "__main__":
    main(parser=build_parser([jobs], "wardlight.llm"))
