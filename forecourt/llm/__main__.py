from forecourt.llm.cli import main

main()
